"""Deterministic pseudorandom values, computed by hashing a seed and a key.

Unlike ``rand`` and ``randomSplit``, they are independent of partitioning and row order, so results
are reproducible across task retries and clusters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

_RESOLUTION = 2**53


def hash_randint(upper_bound: int | Column, seed: int, *keys: str | Column) -> Column:
    """Return a pseudorandom integer in ``[0, upper_bound)``."""
    return pmod(xxhash64(lit(seed).cast("bigint"), *keys), lit(upper_bound))


def hash_uniform(seed: int, *keys: str | Column) -> Column:
    """Return a pseudorandom double in ``[0, 1)``."""
    return hash_randint(_RESOLUTION, seed, *keys) / _RESOLUTION
