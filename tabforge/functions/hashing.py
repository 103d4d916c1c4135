"""Seeded, portable pseudo-randomness as a function of a row key.

``key_hash(key, seed)`` is the first 15 hex digits of ``md5('<seed>:<key>')`` read as a
non-negative 60-bit integer. It depends only on the key and the seed, never on partitioning or row
order, so splits, folds and sampling choices are reproducible on any cluster and in SQL engines
that offer md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_SPAN = float(2 ** HASH_BITS)


def key_hash(key: Column | str, seed: int | str) -> Column:
    """60-bit hash of ``'<seed>:<key>'`` as a bigint column."""
    text = F.concat(F.lit(f"{seed}:"), F.col(key).cast("string") if isinstance(key, str)
                    else key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def uniform(key: Column | str, seed: int | str) -> Column:
    """A uniform draw in [0, 1) determined by key and seed."""
    return key_hash(key, seed) / F.lit(HASH_SPAN)


def key_hash_sql(key_sql: str, seed: int | str) -> str:
    """The same hash written for DuckDB, for oracle queries."""
    return f"('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 15))::BIGINT"
