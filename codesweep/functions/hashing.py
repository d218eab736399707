"""Seeded position hashes that Spark and SQL engines compute identically.

``h`` is the integer value of the first 15 hex digits (60 bits) of
``md5("{seed}:{salt}:{id}")``.  It orders rows reproducibly, independent of
partitioning, and is uniform, so its top bits split rows into even buckets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def position_hash(key: Column | str, salt: str, seed: int = 0) -> Column:
    """60-bit hash of ``"{seed}:{salt}:{key}"`` as a BIGINT."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def name_hash_hex(name: Column | str, seed: int = 0) -> Column:
    """md5 hex of ``"{seed}:{name}"``; orders column names reproducibly."""
    name = F.col(name) if isinstance(name, str) else name
    return F.md5(F.concat(F.lit(f"{seed}:"), name))
