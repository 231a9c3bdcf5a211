"""Deterministic pseudorandom values derived by hashing key columns.

Unlike ``rand``, they are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_from_keys(*keys: Column) -> Column:
    """Hash the keys to a uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52
