"""Deterministic pseudorandom values derived from a row key and a seed.

Unlike ``rand()``, they don't depend on row order or partitioning, and a retried task produces the same values.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    conv,
    get,
    lit,
    lpad,
    pmod,
    when,
    xxhash64,
)

from txnmart.schemas import MONEY

_RADIX = len(string.digits + string.ascii_uppercase)
# 36 ** 9 is far enough below 2 ** 64 that modulo bias is negligible.
_CHARACTERS_PER_DRAW = 9
_DOUBLE_STEPS = 2**53


@dataclass(frozen=True, eq=False)
class RowRandomGenerator:
    """Per-row random value generator. ``identity`` must be unique per row; different salts give independent values."""

    identity: Column
    seed: int

    def bits(self, salt: str) -> Column:
        """Return a uniformly distributed 64-bit integer."""
        return xxhash64(lit(f"{self.seed}/{salt}"), self.identity)

    def below(self, salt: str, limit: int | Column) -> Column:
        """Return a random integer from 0 (inclusive) to ``limit`` (exclusive)."""
        return pmod(self.bits(salt), lit(limit))

    def between(self, salt: str, low: int | Column, high: int | Column) -> Column:
        """Return a random integer from ``low`` to ``high``, inclusive."""
        return self.below(salt, high - low + 1) + low

    def fraction(self, salt: str) -> Column:
        return self.below(salt, _DOUBLE_STEPS) / _DOUBLE_STEPS

    def amount(self, salt: str, low: int | Column, high: int | Column) -> Column:
        """Return a random amount from ``low`` to ``high`` currency units, inclusive, with cent precision."""
        return (
            self.between(salt, low * 100, high * 100).cast("decimal(20,0)") / 100
        ).cast(MONEY)

    def choice(self, salt: str, values: Sequence[object]) -> Column:
        """Sample uniformly from ``values``, which may be literals or columns."""
        return get(array(*map(lit, values)), self.below(salt, len(values)).cast("int"))

    def weighted(self, salt: str, weights: Mapping[object, float]) -> Column:
        """Sample a key from ``weights``, which maps each key to its probability."""
        *leading, last = weights
        uniform = self.fraction(salt)
        cases = (
            when(uniform < bound, value)
            for value, bound in zip(leading, accumulate(weights.values()))
        )
        return coalesce(*cases, lit(last))

    def code(self, salt: str, length: int) -> Column:
        """Return a random string of ``length`` characters from A-Z and 0-9."""
        chunks = []
        for offset in range(0, length, _CHARACTERS_PER_DRAW):
            chunk_size = min(_CHARACTERS_PER_DRAW, length - offset)
            number = self.below(f"{salt}/{offset}", _RADIX**chunk_size).cast("string")
            chunks.append(lpad(conv(number, 10, _RADIX), chunk_size, "0"))
        return concat(*chunks)
