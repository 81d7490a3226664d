"""Deterministic pseudo-random values derived from row keys.

`rand()` depends on partitioning, so a rerun can produce different values. Hashing the row key
with a salt gives reproducible values that are independent across salts.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIFORM_RESOLUTION = 2**52


class KeyedRandom:
    """Generate reproducible random columns by hashing `keys` with a salt."""

    def __init__(self, *keys: Column):
        self._keys = keys

    def below(self, salt: str, bound: int | Column) -> Column:
        """Sample an integer uniformly from 0 to `bound` - 1."""
        return F.pmod(F.xxhash64(F.lit(salt), *self._keys), F.lit(bound))

    def one_of(self, salt: str, values: Sequence[str]) -> Column:
        """Sample one of `values` uniformly."""
        return F.lit(list(values))[self.below(salt, len(values)).cast("int")]

    def weighted(self, salt: str, weights: Mapping[str, int]) -> Column:
        """Sample a key of `weights` with probability proportional to its weight."""
        sample = self.below(salt, sum(weights.values()))
        choices, cumulative_weight = [], 0
        for value, weight in weights.items():
            cumulative_weight += weight
            choices.append(F.when(sample < cumulative_weight, value))
        return F.coalesce(*choices)

    def normal(self, salt: str, mean: float, deviation: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(
            -2
            * F.log(
                (self.below(f"{salt} radius", _UNIFORM_RESOLUTION) + 1)
                / _UNIFORM_RESOLUTION
            )
        )
        angle = self.below(f"{salt} angle", _UNIFORM_RESOLUTION) * (
            2 * math.pi / _UNIFORM_RESOLUTION
        )
        return mean + deviation * radius * F.cos(angle)
