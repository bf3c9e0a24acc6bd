"""Deterministic, hash-based random values.

Values are derived from a seed and the row key, so unlike ``rand`` and ``randomSplit`` they are stable across
repartitioning, task retries and reruns.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

from loomstat.functions.columns import ColumnLike, column

DEFAULT_SEED = 42

_MANTISSA_BITS = 52


def random_key(*keys: ColumnLike, seed: int | str = DEFAULT_SEED) -> Column:
    """Hash the keys to a uniform 64-bit integer that can be used as a random sort key."""
    return xxhash64(lit(seed), *map(column, keys))


def uniform(*keys: ColumnLike, seed: int | str = DEFAULT_SEED) -> Column:
    """Draw a uniform sample from the open interval (0, 1)."""
    bits = shiftrightunsigned(random_key(*keys, seed=seed), 64 - _MANTISSA_BITS)
    return (bits + 0.5) / float(1 << _MANTISSA_BITS)


def normal(*keys: ColumnLike, seed: int | str = DEFAULT_SEED) -> Column:
    """Draw a standard normal sample using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(*keys, seed=f"{seed}:radius")))
    return radius * cos(math.tau * uniform(*keys, seed=f"{seed}:angle"))
