"""Invented customers, accounts, merchants, channels and transactions, computed on the executors from a seed."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_sub,
    format_string,
    get,
    lit,
    lower,
    replace,
    timestamp_seconds,
    when,
    xxhash64,
)

from txnmart.defaults import SEED
from txnmart.functions.draws import RowRandomGenerator
from txnmart.functions.text import new_run_id, format_padded_id
from txnmart.functions.times import audit_time
from txnmart.operators.frames import create_single_row_df, union_all
from txnmart.operators.joins import distinct_keys
from txnmart.operators.sampling import ROW_ID, sample_from_pool
from txnmart.quality.bank_rules import CARD_SOURCE
from txnmart.schemas import (
    ID_FORMATS,
    RAW_ACCOUNTS,
    RAW_CHANNELS,
    RAW_CUSTOMERS,
    RAW_MASTER_TABLES,
    RAW_MERCHANTS,
    RAW_TRANSACTIONS,
    TableSpec,
)
from txnmart.scratch import materialize
from txnmart.sources.tables import DataFrameTableProvider, TableProvider
from txnmart.synthetic.faults import (
    FAULT_RATES,
    NAME_NOISE_RATE,
    add_name_noise,
    apply_fault,
    build_transaction_fault_injectors,
)

# Value distributions for the synthetic bank. Tuples are sampled uniformly; mappings give each value's probability.
FIRST_NAMES = (
    "Ada",
    "Bo",
    "Chidi",
    "Dana",
    "Emil",
    "Farah",
    "Goro",
    "Hana",
    "Ivo",
    "Mei",
)
LAST_NAMES = ("Abe", "Berg", "Costa", "Diaz", "Eze", "Falk", "Gill", "Ho", "Ito", "Kuo")
RISK_LEVELS = {"low": 0.75, "medium": 0.20, "high": 0.05}
ACCOUNT_TYPES = {"checking": 0.55, "savings": 0.45}
ACCOUNT_STATUSES = {"active": 0.92, "frozen": 0.06, "closed": 0.02}
MAX_ACCOUNT_AGE_DAYS = 1825
MERCHANT_CATEGORIES = (
    "5411",
    "5812",
    "5912",
    "5311",
    "4111",
    "5541",
    "5732",
    "7995",
    "4899",
)
MERCHANT_STATUSES = {"active": 0.96, "inactive": 0.04}
# Id, name and type.
CHANNELS = (
    ("CH_ATM", "ATM", "ATM"),
    ("CH_APP", "Mobile App", "APP"),
    ("CH_WEB", "Internet Banking", "WEB"),
    ("CH_BR", "Branch", "BRANCH"),
    ("CH_POS", "Card POS", "POS"),
)
CURRENCIES = {"TWD": 0.91, "USD": 0.03, "JPY": 0.03, "EUR": 0.03}
TRANSACTION_STATUSES = {"success": 0.965, "failed": 0.035}
# Source system, transaction type, fraction of all transactions, minimum amount and maximum amount.
TRANSACTION_PROFILES = (
    ("ATM", "withdraw", 0.14, 100, 50_000),
    ("ATM", "deposit", 0.14, 100, 50_000),
    ("IB", "transfer", 0.16, 100, 300_000),
    ("IB", "billpay", 0.16, 50, 20_000),
    ("CC", "purchase", 0.30, 20, 12_000),
    ("BRANCH", "cash_deposit", 0.05, 100, 50_000),
    ("BRANCH", "counter_transfer", 0.05, 100, 300_000),
)
DAYS_PER_MONTH = 30.5


@dataclass(frozen=True)
class Sizes:
    transactions: int = 100_000
    customers: int = 2_000
    accounts: int = 2_500
    merchants: int = 500


@dataclass(frozen=True)
class Generator:
    """Generates the raw tables for one ingestion batch. Output is deterministic for the same seed and arguments."""

    spark: SparkSession
    seed: int = SEED
    delivery_id: str = field(default_factory=new_run_id)
    arrival: datetime = field(default_factory=audit_time)

    def customers(
        self, count: int, name_noise_rate: float = NAME_NOISE_RATE
    ) -> DataFrame:
        df, rng = self._numbered("customer_id", count)
        name = concat_ws(
            " ",
            rng.choice("first name", FIRST_NAMES),
            rng.choice("last name", LAST_NAMES),
        )
        phone_parts = (
            rng.between("area", 10, 99),
            rng.between("exchange", 100, 999),
            rng.between("line", 100, 999),
        )
        email_local_part = concat_ws(
            ".", replace(name, lit(" ")), rng.code("mailbox", 6)
        )
        customers_df = df.withColumns(
            {
                "name": name,
                "id_hash": rng.code("identity token", 18),
                "phone": format_string("09%d-%d-%d", *phone_parts),
                "email": concat(lower(email_local_part), lit("@example.test")),
                "risk_level": rng.weighted("risk", RISK_LEVELS),
            }
        )
        noisy_df = apply_fault(
            add_name_noise(customers_df, rate=name_noise_rate, seed=self.seed)
        )
        return self._delivered(RAW_CUSTOMERS, noisy_df, source_system="CORE")

    def accounts(self, count: int, customers_df: DataFrame) -> DataFrame:
        """Generate accounts with owners sampled uniformly from ``customers_df``."""
        df, rng = self._numbered("account_id", count)
        return self._delivered(
            RAW_ACCOUNTS,
            _add_sampled_foreign_key(df, customers_df, "customer_id", rng),
            account_type=rng.weighted("type", ACCOUNT_TYPES),
            open_date=date_sub(
                lit(self.arrival),
                rng.between("age", 0, MAX_ACCOUNT_AGE_DAYS).cast("int"),
            ),
            status=rng.weighted("status", ACCOUNT_STATUSES),
            source_system="CORE",
        )

    def merchants(self, count: int) -> DataFrame:
        df, rng = self._numbered("merchant_id", count)
        return self._delivered(
            RAW_MERCHANTS,
            df,
            merchant_name=concat(lit("Merchant_"), rng.code("name", 6)),
            mcc=rng.choice("category", MERCHANT_CATEGORIES),
            status=rng.weighted("status", MERCHANT_STATUSES),
            source_system="CARD",
        )

    def channels(self) -> DataFrame:
        df = union_all(
            create_single_row_df(self.spark, **dict(zip(RAW_CHANNELS.columns, channel)))
            for channel in CHANNELS
        )
        return self._delivered(RAW_CHANNELS, df, source_system="REF")

    def transactions(
        self,
        count: int,
        master_tables: TableProvider,
        start: datetime,
        end: datetime,
        fault_rates: Mapping[str, float] = FAULT_RATES,
        first_number: int = 1,
    ) -> DataFrame:
        """Generate transactions with foreign keys sampled from ``master_tables``, then inject faults.

        Timestamps are sampled at whole seconds from ``start`` to ``end``. For later batches, set ``first_number``
        past the ids already used; otherwise the rows are treated as corrections to earlier transactions.
        """
        df, rng = self._numbered("txn_id", count, first_number)
        for spec in RAW_MASTER_TABLES:
            df = _add_sampled_foreign_key(
                df, master_tables.read(spec), spec.columns[0], rng
            )

        sources, types, weights, min_amounts, max_amounts = zip(*TRANSACTION_PROFILES)
        df = df.withColumn("kind", rng.weighted("kind", dict(enumerate(weights))))
        source, txn_type, min_amount, max_amount = (
            get(lit(list(values)), "kind")
            for values in (sources, types, min_amounts, max_amounts)
        )
        df = df.withColumns(
            {
                "txn_time": timestamp_seconds(
                    rng.between("time", int(start.timestamp()), int(end.timestamp()))
                ),
                "amount": rng.amount("amount", min_amount, max_amount),
                "currency": rng.weighted("currency", CURRENCIES),
                "merchant_id": when(source == CARD_SOURCE, col("merchant_id")),
                "txn_type": txn_type,
                "status": rng.weighted("outcome", TRANSACTION_STATUSES),
                "source_system": source,
            }
        )
        if fault_rates:
            df = materialize(df)
        for inject in build_transaction_fault_injectors(
            self.arrival, fault_rates, self.seed
        ).values():
            df = apply_fault(inject(df))
        return self._delivered(RAW_TRANSACTIONS, df)

    def raw_layer(
        self,
        start: datetime,
        months: int = 12,
        sizes: Sizes = Sizes(),
        fault_rates: Mapping[str, float] = FAULT_RATES,
        name_noise_rate: float = NAME_NOISE_RATE,
        first_number: int = 1,
    ) -> dict[TableSpec, DataFrame]:
        """Generate all five raw tables, ready for ``Warehouse.land``."""
        customers_df = self.customers(sizes.customers, name_noise_rate)
        master_tables = {
            RAW_CUSTOMERS: customers_df,
            RAW_ACCOUNTS: self.accounts(sizes.accounts, customers_df),
            RAW_MERCHANTS: self.merchants(sizes.merchants),
            RAW_CHANNELS: self.channels(),
        }
        end = start + timedelta(days=int(months * DAYS_PER_MONTH))
        transactions_df = self.transactions(
            sizes.transactions,
            DataFrameTableProvider(self.spark, master_tables),
            start,
            end,
            fault_rates,
            first_number,
        )
        return {RAW_TRANSACTIONS: transactions_df, **master_tables}

    def _numbered(
        self, id_column: str, count: int, first_number: int = 1
    ) -> tuple[DataFrame, RowRandomGenerator]:
        df = self.spark.range(first_number, first_number + count).select(
            format_padded_id(col("id"), *ID_FORMATS[id_column]).alias(id_column),
            xxhash64(lit(id_column), "id").alias(ROW_ID),
        )
        return df, RowRandomGenerator(col(ROW_ID), self.seed)

    def _delivered(
        self, spec: TableSpec, rows: DataFrame, **values: Column | str
    ) -> DataFrame:
        column_values = values | {
            "ingestion_time": self.arrival,
            "run_id": self.delivery_id,
        }
        return rows.withColumns(
            {name: lit(value) for name, value in column_values.items()}
        ).select(*spec.columns)


def _add_sampled_foreign_key(
    rows: DataFrame, master_df: DataFrame, key: str, rng: RowRandomGenerator
) -> DataFrame:
    return sample_from_pool(rows, distinct_keys(master_df, [key]), key, rng.bits(key))
