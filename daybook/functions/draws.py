"""Deterministic pseudorandom column expressions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.columns import as_column

Seed = int | str

_FRACTION_BITS = 53


@dataclass(frozen=True)
class DeterministicRandom:
    """Pseudorandom values derived by hashing a seed, a salt and a row's key columns.

    Unlike ``rand(seed)``, the values are stable across repartitioning and task retries. Different
    salts produce independent values.
    """

    seed: Seed
    identity: tuple[str, ...]

    def bits(self, salt: str) -> Column:
        """Return a uniformly distributed 64-bit integer."""
        return F.xxhash64(F.lit(f"{self.seed}/{salt}"), *map(as_column, self.identity))

    def between(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer from ``low`` to ``high``, inclusive."""
        return F.pmod(self.bits(salt), F.lit(high - low + 1)) + low

    def chance(self, salt: str, probability: float) -> Column:
        """Return a boolean column that is true with the given probability."""
        mantissa = F.shiftrightunsigned(self.bits(salt), 64 - _FRACTION_BITS)
        return mantissa < F.lit(float(probability) * 2**_FRACTION_BITS)
