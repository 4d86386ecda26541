"""Definitions of the fifteen warehouse tables across the raw, stg, mart and meta layers."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TIME = TimestampType()
LONG = LongType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

# Columns that record when a row was written; they default to the write timestamp.
AUDIT_COLUMNS = ("created_at", "updated_at")

# TXN_KEY uniquely identifies a transaction; PAYMENT_KEY is used to detect suspected duplicate payments.
TXN_KEY = ("txn_id", "source_system")
PAYMENT_KEY = ("account_id", "txn_time", "amount")

# Prefix and zero-padded width used to format numeric IDs.
ID_FORMATS = {
    "txn_id": ("T", 12),
    "account_id": ("A", 10),
    "customer_id": ("C", 8),
    "merchant_id": ("M", 8),
}

RUN_COUNTERS = ("rows_raw", "rows_stg", "rows_mart", "rows_quarantine")


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition. Not-null, unique and foreign key constraints are validated on every write."""

    layer: str
    table: str
    schema: StructType
    unique: tuple[tuple[str, ...], ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    # Files are sorted by these columns to enable data skipping. For a keyed table they must be key columns, and
    # the files of each write are range-partitioned on them.
    sorted_by: tuple[str, ...] = ()
    # Foreign key: every row must match a row of this parent table on the parent's single key column.
    references: "TableSpec | None" = None

    @property
    def name(self) -> str:
        return f"{self.layer}.{self.table}"

    @property
    def flat_name(self) -> str:
        """The table name in flat namespaces: export directories and SQL queries."""
        return (
            f"{self.layer}_{self.table}" if self.layer in ("raw", "stg") else self.table
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]

    @property
    def key(self) -> tuple[str, ...]:
        """The merge key columns."""
        return self.unique[0]

    def widened(self, schema: StructType) -> "TableSpec":
        """Return a copy with the extra columns of ``schema``. Readers using the original spec don't see them."""
        extra_fields = (
            column for column in schema.toNullable() if column.name not in self.columns
        )
        return replace(self, schema=StructType([*self.schema, *extra_fields]))

    def defaults_at(self, now: datetime) -> dict[str, object]:
        """Return the default values of omitted columns for a write at ``now``."""
        return {**dict.fromkeys(AUDIT_COLUMNS, now), **self.defaults}


def columns(required: Collection[str], /, **types: DataType) -> StructType:
    """Build a schema from the given columns in order. Columns are nullable unless listed in ``required``."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in types.items()
        ]
    )


def _delivered(**types: DataType) -> StructType:
    """Build a raw-layer schema: the source columns followed by ``ingestion_time`` and ``run_id``."""
    return columns(
        {"ingestion_time", "run_id"}, **types, ingestion_time=TIME, run_id=TEXT
    )


_TXN_LEADING_COLUMNS = {"txn_id": TEXT, "txn_time": TIME, "amount": MONEY}
_TXN_TRAILING_COLUMNS = dict.fromkeys(
    (
        "account_id",
        "customer_id",
        "channel_id",
        "merchant_id",
        "txn_type",
        "status",
        "source_system",
    ),
    TEXT,
)

RAW_TRANSACTIONS = TableSpec(
    "raw",
    "transactions",
    _delivered(**_TXN_LEADING_COLUMNS, currency=TEXT, **_TXN_TRAILING_COLUMNS),
    sorted_by=("txn_time",),
)
RAW_CUSTOMERS = TableSpec(
    "raw",
    "customers",
    _delivered(
        customer_id=TEXT,
        name=TEXT,
        id_hash=TEXT,
        phone=TEXT,
        email=TEXT,
        risk_level=TEXT,
        source_system=TEXT,
    ),
)
RAW_ACCOUNTS = TableSpec(
    "raw",
    "accounts",
    _delivered(
        account_id=TEXT,
        customer_id=TEXT,
        account_type=TEXT,
        open_date=DateType(),
        status=TEXT,
        source_system=TEXT,
    ),
)
RAW_MERCHANTS = TableSpec(
    "raw",
    "merchants",
    _delivered(
        merchant_id=TEXT, merchant_name=TEXT, mcc=TEXT, status=TEXT, source_system=TEXT
    ),
)
RAW_CHANNELS = TableSpec(
    "raw",
    "channels",
    _delivered(
        channel_id=TEXT, channel_name=TEXT, channel_type=TEXT, source_system=TEXT
    ),
)

STAGING = TableSpec(
    "stg",
    "transactions",
    columns(
        {"run_id", "is_duplicate_suspect", "created_at"},
        run_id=TEXT,
        **_TXN_LEADING_COLUMNS,
        currency_std=TEXT,
        **_TXN_TRAILING_COLUMNS,
        is_duplicate_suspect=BooleanType(),
        created_at=TIME,
    ),
    defaults={"is_duplicate_suspect": False},
)


def _build_dimension_spec(entity: str, *attributes: str) -> TableSpec:
    surrogate_key = f"{entity}_sk"
    business_key = f"{entity}_id"
    types = {
        surrogate_key: LONG,
        business_key: TEXT,
        **dict.fromkeys(attributes, TEXT),
        "updated_at": TIME,
    }
    schema = columns({surrogate_key, business_key, "updated_at"}, **types)
    return TableSpec(
        "mart", f"dim_{entity}", schema, unique=((business_key,), (surrogate_key,))
    )


DIM_CUSTOMER = _build_dimension_spec("customer", "name_std", "risk_level")
DIM_ACCOUNT = _build_dimension_spec("account", "customer_id", "account_type", "status")
DIM_MERCHANT = _build_dimension_spec("merchant", "merchant_name", "mcc", "status")
DIM_CHANNEL = _build_dimension_spec("channel", "channel_name", "channel_type")

FACT = TableSpec(
    "mart",
    "fact_transactions",
    columns(
        {*TXN_KEY, "created_at"},
        txn_id=TEXT,
        source_system=TEXT,
        txn_time=TIME,
        amount=MONEY,
        currency_std=TEXT,
        account_sk=LONG,
        customer_sk=LONG,
        channel_sk=LONG,
        merchant_sk=LONG,
        txn_type=TEXT,
        status=TEXT,
        run_id=TEXT,
        created_at=TIME,
    ),
    unique=(TXN_KEY,),
    sorted_by=("source_system", "txn_id"),
)

ETL_STATE = TableSpec(
    "meta",
    "etl_state",
    columns(
        {"pipeline_name", "updated_at"},
        pipeline_name=TEXT,
        last_watermark=TIME,
        updated_at=TIME,
    ),
    unique=(("pipeline_name",),),
)
RUN_LOG = TableSpec(
    "meta",
    "etl_run_log",
    columns(
        {"run_id", "pipeline_name", "start_time", "status", "created_at"},
        run_id=TEXT,
        pipeline_name=TEXT,
        start_time=TIME,
        end_time=TIME,
        status=TEXT,
        watermark_start=TIME,
        watermark_end=TIME,
        **dict.fromkeys(RUN_COUNTERS, LONG),
        error_message=TEXT,
        created_at=TIME,
    ),
    unique=(("run_id",),),
    defaults=dict.fromkeys(RUN_COUNTERS, 0),
)
DQ_RESULTS = TableSpec(
    "meta",
    "dq_results",
    columns(
        {
            "run_id",
            "rule_id",
            "rule_name",
            "total_cnt",
            "fail_cnt",
            "fail_ratio",
            "created_at",
        },
        run_id=TEXT,
        rule_id=TEXT,
        rule_name=TEXT,
        total_cnt=LONG,
        fail_cnt=LONG,
        fail_ratio=DecimalType(6, 3),
        created_at=TIME,
    ),
    unique=(("run_id", "rule_id"),),
    references=RUN_LOG,
)
QUARANTINE = TableSpec(
    "meta",
    "quarantine_transactions",
    columns(
        {"run_id", "rule_id", "fail_reason", "created_at"},
        run_id=TEXT,
        rule_id=TEXT,
        fail_reason=TEXT,
        **_TXN_LEADING_COLUMNS,
        currency=TEXT,
        **_TXN_TRAILING_COLUMNS,
        ingestion_time=TIME,
        created_at=TIME,
    ),
    references=RUN_LOG,
)

RAW_MASTER_TABLES = (RAW_CUSTOMERS, RAW_ACCOUNTS, RAW_MERCHANTS, RAW_CHANNELS)
RAW_TABLES = (RAW_TRANSACTIONS, *RAW_MASTER_TABLES)
MART_TABLES = (DIM_CUSTOMER, DIM_ACCOUNT, DIM_MERCHANT, DIM_CHANNEL, FACT)
RUN_METADATA_TABLES = (ETL_STATE, RUN_LOG)
# Persistent tables carry state between loads; per-run tables get new rows from each run, tagged with its run ID.
PERSISTENT_TABLES = (*RAW_TABLES, *MART_TABLES, *RUN_METADATA_TABLES)
PER_RUN_TABLES = (STAGING, DQ_RESULTS, QUARANTINE)
ALL_TABLES = (*PERSISTENT_TABLES, *PER_RUN_TABLES)
