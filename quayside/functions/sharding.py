"""Key-to-shard routing.

A key's shard is its position among equal ranges of a 32-bit hash: the first
eight hex digits of the MD5 of the key's UTF-8 bytes, read as an unsigned
integer ``h``, give shard ``floor(h * shards / 2^32)``. The same key always
lands on the same shard, and keys spread evenly over the ranges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 4294967296  # 2^32


def key_hash(key: Column) -> Column:
    """Unsigned value of the first 8 hex digits of MD5(key)."""
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def shard_of(key: Column, shards: int) -> Column:
    """Shard number in [0, shards) for ``key``."""
    return F.floor(key_hash(key) * F.lit(shards) / F.lit(HASH_RANGE)).cast("int")


def shard_name(shard: Column) -> Column:
    """Shard id text in the stream's naming, e.g. shardId-000000000003."""
    return F.format_string("shardId-%012d", shard)
