"""Deterministic pseudorandom values derived from a seed and the row key.

`rand(seed)` depends on partitioning. A hash of the key does not, so generated tables are
reproducible across clusters and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import element_at, lit, pmod, xxhash64

from railspark.functions.money import MONEY


class KeyedRandom:
    """Generate one independent uniform value per `salt` for the row identified by `keys`."""

    def __init__(self, seed: int, *keys: Column | str):
        self._seed = seed
        self._keys = keys

    def between(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Return a random integer between `low` and `high`, inclusive."""
        key_hash = xxhash64(lit(f"{self._seed}:{salt}"), *self._keys)
        return pmod(key_hash, lit(high - low + 1)) + low

    def money(self, salt: str, low: int, high: int) -> Column:
        """Return a random amount from `low` to `high` currency units, inclusive, to the cent."""
        cents = self.between(salt, low * 100, high * 100)
        return (cents.cast("decimal(12,0)") / 100).cast(MONEY)

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        """Return a random element of `options`."""
        index = self.between(salt, 1, len(options)).cast("int")
        return element_at(lit(list(options)), index)
