"""The rule sets for bank transactions."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from txnmart.functions.text import standardize_currency
from txnmart.operators.joins import Lookup
from txnmart.quality.rules import (
    Rule,
    current_version_has,
    evaluate_rules,
    exists_in,
    not_after,
    not_null,
    one_of,
    filter_passing_rows,
    strictly_between,
    unique,
)
from txnmart.schemas import (
    RAW_ACCOUNTS,
    RAW_CHANNELS,
    RAW_CUSTOMERS,
    RAW_MERCHANTS,
    RAW_TRANSACTIONS,
    TXN_KEY,
)
from txnmart.sources.tables import TableProvider

# A valid transaction has all required fields, an amount within the exclusive bounds, and an allowed currency.
REQUIRED_FIELDS = (
    "txn_id",
    "txn_time",
    "amount",
    "account_id",
    "channel_id",
    "source_system",
)
AMOUNT_RANGE = (0, 5_000_000)
ALLOWED_CURRENCIES = ("TWD", "USD", "JPY", "EUR")

CARD_SOURCE = "CC"

# Master tables referenced by the standard rules.
REFERENCED_MASTERS = (RAW_ACCOUNTS, RAW_CHANNELS, RAW_MERCHANTS)

# Factory that builds a list of rules from a provider of the master tables and an as-of timestamp.
RuleSet = Callable[[TableProvider, datetime], list[Rule]]


def with_standard_currency(transactions_df: DataFrame) -> DataFrame:
    """Add ``currency_std``, the standardized code that the rules and the mart use instead of the source value."""
    currency = col("currency")
    # Fast path: nearly all rows already have an allowed code, and comparing is several times cheaper than standardizing.
    currency_std = when(currency.isin(*ALLOWED_CURRENCIES), currency).otherwise(
        standardize_currency(currency)
    )
    return transactions_df.withColumn("currency_std", currency_std)


def requires_merchant() -> Column:
    return (col("source_system") == CARD_SOURCE) | (col("txn_type") == "purchase")


def row_rules(tables: TableProvider, as_of: datetime) -> list[Rule]:
    """Build the seven row-level standard rules. They ignore other rows, so they also work on streams and samples."""
    merchant_exists = exists_in("merchant_id", tables.read(RAW_MERCHANTS))
    return [
        Rule("R001", "Required fields not null", not_null(*REQUIRED_FIELDS)),
        Rule(
            "R002",
            "Amount within valid range",
            strictly_between("amount", *AMOUNT_RANGE),
        ),
        Rule(
            "R003", "Currency in allowlist", one_of("currency_std", ALLOWED_CURRENCIES)
        ),
        Rule("R004", "Transaction time not in future", not_after("txn_time", as_of)),
        Rule(
            "R005",
            "Account FK exists",
            exists_in("account_id", tables.read(RAW_ACCOUNTS)),
        ),
        Rule(
            "R006",
            "Channel FK exists",
            exists_in("channel_id", tables.read(RAW_CHANNELS)),
        ),
        Rule(
            "R007",
            "Merchant FK exists for card purchase",
            merchant_exists.only_if(requires_merchant()),
        ),
    ]


def build_standard_rules(
    tables: TableProvider, as_of: datetime, batch_keys: Sequence[str] = ()
) -> list[Rule]:
    """Build all eight standard rules. If given, ``batch_keys`` define the batches within which keys must be unique."""
    unique_key_rule = Rule(
        "R008", "No duplicate txn_id+source in batch", unique(*TXN_KEY, *batch_keys)
    )
    return [*row_rules(tables, as_of), unique_key_rule]


def ownership_rules(tables: TableProvider, as_of: datetime | None = None) -> list[Rule]:
    """Build stricter rules on the customer and the current account and merchant state. ``as_of`` is unused."""
    accounts_df = tables.read(RAW_ACCOUNTS)
    merchants_df = tables.read(RAW_MERCHANTS)
    customer_owns_account = current_version_has(
        "account_id", accounts_df, "customer_id", col("customer_id")
    )
    merchant_active = current_version_has(
        "merchant_id", merchants_df, "status", "active"
    )
    return [
        Rule(
            "C001",
            "Customer exists",
            exists_in("customer_id", tables.read(RAW_CUSTOMERS)),
        ),
        Rule("C002", "Customer owns the account", customer_owns_account),
        Rule(
            "C003",
            "Account is active",
            current_version_has("account_id", accounts_df, "status", "active"),
        ),
        Rule(
            "C004",
            "Merchant is active",
            merchant_active.only_if(isnotnull("merchant_id")),
        ),
    ]


def validate_feed(
    tables: TableProvider, rules: Sequence[Rule], also: Sequence[Lookup] = ()
) -> DataFrame:
    """All raw transactions with ``currency_std``, the verdicts of ``rules`` and the lookups in ``also``."""
    return evaluate_rules(
        with_standard_currency(tables.read(RAW_TRANSACTIONS)), rules, also
    )


def validate_deliveries(tables: TableProvider, as_of: datetime) -> DataFrame:
    """All raw transactions with the verdicts of the standard rules, each delivery being a batch of its own."""
    return validate_feed(
        tables, build_standard_rules(tables, as_of, batch_keys=["run_id"])
    )


def get_clean_transactions(
    tables: TableProvider, as_of: datetime, also: Sequence[Lookup] = ()
) -> DataFrame:
    """The raw transactions that a full load would accept."""
    return filter_passing_rows(
        with_standard_currency(tables.read(RAW_TRANSACTIONS)),
        build_standard_rules(tables, as_of),
        also,
    )
