"""Intermediate tables stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from txnmart.files import TemporaryFolder, write_parquet

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnmart-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create an empty shared directory that is deleted when the application exits."""
    return TemporaryFolder(spark, checkpoint_root(spark), f"txnmart-{label}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet, and return a DataFrame backed by those files.

    This truncates the lineage like ``checkpoint()``, and later reads also get column pruning and accurate size
    statistics. The files are deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    scratch_dir = create_scratch_dir(df.sparkSession, "rows")
    if scope := _scratch_scope.get():
        scope.callback(scratch_dir.remove)
    write_parquet(df, scratch_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in the block on exit, so it doesn't accumulate in a long-running application."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield
