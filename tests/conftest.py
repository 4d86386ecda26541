import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward_bank
from tests.support import MASTER_DATA, export_tables
from txnmart import ExportFolder, Warehouse, build_session
from txnmart.schemas import RAW_MASTER_TABLES


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "txnmart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_exports() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_exports(tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("awkward")
    pq.write_table(awkward_bank.EVENTS, export_dir / "events.parquet")
    return export_tables(export_dir, awkward_bank.tables())


@pytest.fixture(scope="session")
def empty_exports(tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("empty")
    pq.write_table(awkward_bank.EVENTS.slice(0, 0), export_dir / "events.parquet")
    return export_tables(export_dir, {})


@pytest.fixture(scope="session")
def master_exports(tmp_path_factory) -> str:
    return export_tables(tmp_path_factory.mktemp("masters"), MASTER_DATA)


@pytest.fixture
def warehouse(spark, tmp_path, master_exports) -> Warehouse:
    """Create a warehouse seeded with only one customer, account, merchant and channel in its raw layer."""
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for spec in RAW_MASTER_TABLES:
        warehouse.table(spec).adopt(ExportFolder(spark, master_exports).paths(spec))
    return warehouse
