"""Standardize codes, names and IDs."""

import re
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    concat,
    format_string,
    lit,
    lower,
    nullifzero,
    regexp_replace,
    trim,
    upper,
    when,
)

# Maps informal currency codes to their ISO codes.
CURRENCY_ALIASES = {"NTD": "TWD"}

# All Unicode whitespace characters, the highest being U+3000 (ideographic space). Spark's trim strips only U+0020.
UNICODE_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_UUID_PATTERN = r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"


def standardize_currency(
    currency: Column, aliases: Mapping[str, str] = CURRENCY_ALIASES
) -> Column:
    """Trim and uppercase a currency code, and map aliases to their ISO codes."""
    code = upper(btrim(currency, lit(UNICODE_WHITESPACE)))
    return coalesce(
        *(when(code == alias, iso_code) for alias, iso_code in aliases.items()), code
    )


def standardize_name(name: Column) -> Column:
    """Collapse runs of ASCII whitespace to single spaces and trim. Case is preserved; null becomes ''."""
    return trim(regexp_replace(coalesce(name, lit("")), r"\s+", " "))


def format_padded_id(number: Column, prefix: str, width: int) -> Column:
    """Append ``number`` to ``prefix``, zero-padded to ``width`` including the sign. It is never truncated."""
    return when(
        number.isNotNull(), concat(lit(prefix), format_string(f"%0{width}d", number))
    )


def new_run_id() -> str:
    return str(uuid4())


def canonical_run_id(text: Column) -> Column:
    """Return the UUID in ``text`` trimmed and lowercased, or null if it is malformed."""
    trimmed = trim(text)
    return when(trimmed.rlike(rf"\A{_UUID_PATTERN}\z"), lower(trimmed))


def parse_run_id(text: str) -> str:
    """Normalize a Python string like ``canonical_run_id``, raising ``ValueError`` if the ID is malformed."""
    trimmed = text.strip(" ")
    if not re.fullmatch(_UUID_PATTERN, trimmed):
        raise ValueError(f"A run id must be a UUID, not {text!r}")
    return trimmed.lower()


def position_in(text: Column, values: Sequence[str]) -> Column:
    """Return the 1-based index of ``text`` in ``values``, or null if it is not found."""
    return nullifzero(array_position(lit(list(values)), text)).cast("int")
