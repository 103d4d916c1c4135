"""Seeded splits, folds and batches that depend only on the seed and the row key.

Rows are ordered by ``key_hash(key, seed)`` and numbered with distributed bucket ranking, so the
assignment never depends on partitioning or input order, and exact count rules (ceil of a share,
largest-remainder class quotas, balanced folds) hold exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import key_hash
from ..functions.ranking import hash_positions, largest_remainder, ordered_positions

import math


def _class_counts(df: DataFrame, label: str, groups: list[str] | None = None) -> dict:
    groups = groups or []
    rows = df.groupBy(*groups, label).agg(F.count(F.lit(1)).alias("n")).collect()
    return {tuple(r[g] for g in groups) + (r[label],): r["n"] for r in rows}


def random_split(df: DataFrame, key: str, share: float, seed: int,
                 labels: tuple[str, str] = ("test", "train"), out: str = "split") -> DataFrame:
    """Exactly ceil(share * n) rows get ``labels[0]``: those with the smallest key hashes."""
    n = df.count()
    t = math.ceil(round(share * n, 9))
    ranked = hash_positions(df.withColumn("__h", key_hash(key, seed)), "__h", key,
                            out="__pos", n_rows=n)
    return ranked.withColumn(out, F.when(F.col("__pos") < t, F.lit(labels[0]))
                             .otherwise(F.lit(labels[1]))).drop("__h", "__pos")


def stratified_split(df: DataFrame, key: str, label: str, share: float, seed: int | str,
                     labels: tuple[str, str] = ("test", "train"), out: str = "split",
                     groups: list[str] | None = None) -> DataFrame:
    """Class quotas by largest remainder of ceil(share * n); lowest hashes within a class first.

    ``groups`` splits each group independently (for example one split per repeat), with the
    seed salted by the group values.
    """
    groups = groups or []
    counts = _class_counts(df, label, groups)
    by_group: dict = {}
    for k, n in counts.items():
        by_group.setdefault(k[:-1], {})[k[-1]] = n
    quota_rows = []
    for g, cls in by_group.items():
        q = largest_remainder({c: n for c, n in cls.items() if c is not None}, share)
        if None in cls:
            q[None] = 0
        quota_rows += [(*g, c, int(v)) for c, v in q.items()]
    spark = df.sparkSession
    label_type = df.schema[label].dataType.simpleString()
    gtypes = [f"`{g}` {df.schema[g].dataType.simpleString()}" for g in groups]
    quotas = spark.createDataFrame(
        quota_rows, ", ".join(gtypes + [f"`{label}` {label_type}", "__quota long"]))
    salt = F.concat_ws(":", F.lit(str(seed)), *[F.col(g).cast("string") for g in groups])
    hashed = df.withColumn("__h", key_hash(F.concat_ws(":", salt, F.col(key).cast("string")),
                                           "s"))
    ranked = hash_positions(hashed, "__h", key, groups=[*groups, label], out="__pos",
                            n_rows=sum(counts.values()))
    joined = ranked.join(F.broadcast(quotas), [*groups, label], "left")
    return joined.withColumn(out, F.when(F.col("__pos") < F.col("__quota"), F.lit(labels[0]))
                             .otherwise(F.lit(labels[1]))).drop("__h", "__pos", "__quota")


def kfold(df: DataFrame, key: str, k: int, seed: int, out: str = "fold") -> DataFrame:
    """Fold = hash position mod k: sizes floor(n/k) or one more, first n mod k folds larger."""
    ranked = hash_positions(df.withColumn("__h", key_hash(key, seed)), "__h", key, out="__pos")
    return ranked.withColumn(out, (F.col("__pos") % k).cast("int")).drop("__h", "__pos")


def stratified_kfold(df: DataFrame, key: str, label: str, k: int, seed: int,
                     out: str = "fold") -> DataFrame:
    """Per class, rows dealt round-robin over folds in hash order, each class starting where the
    previous one stopped, so class counts per fold differ by at most 1."""
    counts = _class_counts(df, label)
    start, offsets = 0, []
    for (c,), n in sorted(counts.items(), key=lambda kv: (kv[0][0] is None, kv[0][0])):
        offsets.append((c, start % k))
        start += n
    spark = df.sparkSession
    off = spark.createDataFrame(
        offsets, f"`{label}` {df.schema[label].dataType.simpleString()}, __off long")
    ranked = hash_positions(df.withColumn("__h", key_hash(key, seed)), "__h", key,
                            groups=[label], out="__pos", n_rows=sum(counts.values()))
    return (ranked.join(F.broadcast(off), [label], "left")
            .withColumn(out, ((F.col("__pos") + F.col("__off")) % k).cast("int"))
            .drop("__h", "__pos", "__off"))


def ordered_split(df: DataFrame, order: str, share_first: float,
                  labels: tuple[str, str] = ("train", "validation"),
                  out: str = "split") -> DataFrame:
    """The first floor(share * n) rows in ``order`` get ``labels[0]``, the rest ``labels[1]``."""
    n = df.count()
    cut = math.floor(round(share_first * n, 9))
    ranked = ordered_positions(df, order, out="__pos", n_rows=n)
    return ranked.withColumn(out, F.when(F.col("__pos") < cut, F.lit(labels[0]))
                             .otherwise(F.lit(labels[1]))).drop("__pos")


def batches(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Seeded shuffle into batches: batch_id = position div size, position_in_batch = mod."""
    ranked = hash_positions(df.withColumn("__h", key_hash(key, seed)), "__h", key, out="__pos")
    return ranked.select(*[c for c in df.columns],
                         F.floor(F.col("__pos") / size).cast("long").alias("batch_id"),
                         (F.col("__pos") % size).cast("int").alias("position_in_batch"))
