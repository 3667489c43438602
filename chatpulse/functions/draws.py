"""Deterministic pseudorandom values derived from a seed and a row key.

``rand`` depends on partitioning and row order, so a retried task could publish a different
decision from the one already sent. Hashing the row key gives the same result on every retry.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def fast_draw(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform 64-bit hash that is cheap enough to compute for every message."""
    return F.xxhash64(F.lit(f"{seed}|{salt}"), *key_cols)


def auditable_draw(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform 32-bit hash that can be reproduced outside Spark.

    The value is the first eight hex digits of the MD5 of ``seed|salt|key_cols``.
    """
    digest = F.md5(F.concat_ws("|", F.lit(f"{seed}|{salt}"), *key_cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def pick_element(choices: Column, hash_value: Column) -> Column:
    """Return the array element at index ``hash_value`` modulo the array size."""
    return F.get(choices, F.pmod(hash_value, F.size(choices)).cast("int"))
