"""Deterministic pseudorandom values derived from the row id, so reruns and task retries give the same results."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(salt: str, seed: int, key_col: str = "txn_id") -> Column:
    """Hash the row id to a uniform 64-bit integer. Different salts give independent values.

    xxHash64 is a permutation of the 64-bit integers, so distinct ids never collide.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(key_col).cast("bigint"))


def seeded_uniform(salt: str, seed: int, key_col: str = "txn_id") -> Column:
    """Hash the row id to a uniform double in [0, 1)."""
    return F.shiftrightunsigned(draw(salt, seed, key_col), 11) / float(1 << 53)
