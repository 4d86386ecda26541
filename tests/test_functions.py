import random
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import parse_utc, make_df_from_columns, collect_records, run_id
from txnmart.functions import display, numbers, text, times
from txnmart.functions.draws import RowRandomGenerator
from txnmart.operators.frames import conform_schema
from txnmart.schemas import MONEY, columns


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its expected value.

    Each key is a single argument or a tuple of arguments.
    """

    def assert_cases(column_fn, cases):
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        df = make_df_from_columns(
            spark,
            **{
                f"argument{index}": list(column)
                for index, column in enumerate(zip(*inputs))
            },
        )
        results = collect_records(
            df.select(column_fn(*map(col, df.columns)).alias("result"))
        )
        assert dict(zip(cases, (row["result"] for row in results))) == cases

    return assert_cases


def test_standardize_currency_trims_uppercases_resolves_aliases_and_is_idempotent(
    check,
):
    cases = {
        " ntd ": "TWD",
        "\u3000usd\xa0\r\n": "USD",
        "\x1cJPY\x85": "JPY",
        "\u200bUSD": "\u200bUSD",
        "t wd": "T WD",
        "NTDX": "NTDX",
        "  ": "",
        None: None,
    }
    check(text.standardize_currency, cases)
    check(
        lambda currency: text.standardize_currency(text.standardize_currency(currency)),
        cases,
    )
    check(
        lambda currency: text.standardize_currency(currency, {"RMB": "CNY"}),
        {"rmb": "CNY", "ntd": "NTD"},
    )


def test_standardize_name_normalizes_only_ascii_whitespace(check):
    check(
        text.standardize_name,
        {" a\t\x0b\r\nB ": "a B", "a\xa0b\u3000": "a\xa0b\u3000", None: ""},
    )


def test_format_padded_id_includes_sign_in_width_and_never_truncates(check):
    check(
        lambda number: text.format_padded_id(number, "C", 4),
        {7: "C0007", -7: "C-007", 123456: "C123456", None: None},
    )


def test_run_id_validation_is_consistent_for_columns_and_strings(check):
    valid_id = run_id(1)
    malformed_ids = [
        valid_id[:-1],
        f"x{valid_id}",
        f"{valid_id}\n",
        valid_id.replace("-", ""),
        valid_id.replace("1", "１"),
        "",
    ]
    check(
        text.canonical_run_id,
        {f" {valid_id.upper()} ": valid_id, None: None} | dict.fromkeys(malformed_ids),
    )
    assert text.parse_run_id(f" {valid_id.upper()} ") == valid_id
    for malformed_id in malformed_ids:
        with pytest.raises(ValueError):
            text.parse_run_id(malformed_id)


def test_rounded_percent_uses_exact_arithmetic(check):
    check(
        numbers.rounded_percent,
        {(23, 160): Decimal("14.38"), (2**62, 2**62): Decimal(100), (0, 0): None},
    )


def test_fail_ratio_is_rounded_twice(check):
    check(
        numbers.fail_ratio,
        {(1, 2001): Decimal("0.001"), (1, 2003): Decimal(0), (5, 5): Decimal(1)},
    )


def test_fill_default_replaces_null_and_unparsable_values(check):
    check(numbers.fill_default, {"12": 12, "many": 0, None: 0})


def test_day_bucket_and_duration_seconds(check):
    check(
        times.day_bucket,
        {parse_utc("1969-12-31 23:59:59.5"): parse_utc("1969-12-31"), None: None},
    )
    start = parse_utc("2026-01-01")
    check(
        times.duration_seconds,
        {
            (start, parse_utc("2026-01-01 00:01:00.000001")): 60.000001,
            (start, None): None,
        },
    )


def test_display_formatting(check):
    check(
        display.format_timestamp,
        {parse_utc("2025-07-04 09:05:00.9"): "2025-07-04 09:05:00+0000", None: ""},
    )
    check(
        display.format_amount,
        {Decimal("-9999999999999999.99"): "-9,999,999,999,999,999.99", None: "0.00"},
    )
    rounding_cases = {
        Decimal("0.25"): "0.2s",
        Decimal("0.35"): "0.4s",
        Decimal(1200): "1200.0s",
        None: "-",
    }
    check(
        lambda seconds: display.format_metric(seconds, 1, "s", missing="-"),
        rounding_cases,
    )


def test_run_id_round_trips_through_run_label(check):
    def round_trip(status, row_count):
        return display.extract_run_id(
            display.format_run_label(
                lit(parse_utc("2026-01-01")), status, row_count, lit(run_id(3))
            )
        )

    check(round_trip, {("a | b", 5): run_id(3), ("success", None): run_id(3)})


def test_doubles_are_rounded_to_cents_from_shortest_decimal_repr(spark):
    rng = random.Random(0)
    doubles = [
        rng.randrange(-(10**digits), 10**digits) / 1000
        for digits in range(1, 19)
        for _ in range(100)
    ]
    conformed_df = conform_schema(
        make_df_from_columns(spark, amount=doubles),
        columns((), amount=MONEY),
        lenient=True,
    )
    expected = [
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in doubles
    ]
    assert [row["amount"] for row in collect_records(conformed_df)] == expected


def test_random_columns_are_independent_and_follow_expected_distributions(spark):
    generator = RowRandomGenerator(col("id"), seed=1)
    random_columns = {
        "die": generator.between("die", 1, 6),
        "coin": generator.choice("coin", ["heads", None]),
        "size": generator.weighted("size", {"small": 0.9, "large": 0.1}),
        "amount": generator.amount("amount", -1, 1),
        "code": generator.code("code", 18),
    }
    rows = collect_records(spark.range(24_000).withColumns(random_columns))

    joint_counts = Counter((row["die"], row["coin"]) for row in rows)
    assert joint_counts == pytest.approx(
        {(die, coin): 2000 for die in range(1, 7) for coin in ("heads", None)}, rel=0.1
    )
    assert sum(row["size"] == "large" for row in rows) == pytest.approx(2400, rel=0.1)
    assert {row["amount"] for row in rows} == {
        Decimal(cents) / 100 for cents in range(-100, 101)
    }
    assert len(
        {row["code"] for row in rows if re.fullmatch("[A-Z0-9]{18}", row["code"])}
    ) == len(rows)
