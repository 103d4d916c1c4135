"""Distributed global ranking without a single-task window.

A window ordered over a whole table (or over a binary label) puts every row into one or two
tasks. Instead rows are cut into many buckets along the order key, buckets are counted (a small
summary table), the running offset of each bucket is computed on that summary, and rows are
numbered inside their bucket only. Bucket windows run in parallel; the summary is bounded by the
bucket count, which is chosen from the row count, so the broadcast offsets stay small.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .hashing import HASH_BITS

ROWS_PER_BUCKET = 2_000_000
MAX_BUCKET_BITS = 20


def _bucket_bits(n_rows: int) -> int:
    want = max(1, math.ceil(n_rows / ROWS_PER_BUCKET))
    return min(MAX_BUCKET_BITS, max(4, math.ceil(math.log2(want)) + 2))


def _number_in_buckets(df: DataFrame, bucket: Column, order: list[Column],
                       groups: list[str], out: str) -> DataFrame:
    tagged = df.withColumn("__bucket", bucket)
    counts = tagged.groupBy(*groups, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    w_off = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "__bucket",
                            F.coalesce(F.sum("__n").over(w_off), F.lit(0)).alias("__offset"))
    w_in = Window.partitionBy(*groups, "__bucket").orderBy(*order)
    numbered = tagged.withColumn("__rn", F.row_number().over(w_in))
    return (_with_offsets(numbered, offsets, groups)
            .withColumn(out, (F.col("__offset") + F.col("__rn") - 1).cast("long"))
            .drop("__bucket", "__rn", "__offset"))


def _with_offsets(df: DataFrame, offsets: DataFrame, groups: list[str]) -> DataFrame:
    """Join the bucket summary; rows whose group is NULL belong to the NULL group."""
    keys = [*groups, "__bucket"]
    other = offsets.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
                           *[c for c in offsets.columns if c not in keys])
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"__k{i}"))
    return df.join(F.broadcast(other), same).drop(*[f"__k{i}" for i in range(len(keys))])


def _splits(edges: list) -> list[float]:
    """Bucket edges for a Bucketizer, which needs one inner edge even for a table without rows."""
    return [-math.inf, *(sorted({float(e) for e in edges if e is not None}) or [0.0]), math.inf]


def hash_positions(df: DataFrame, hash_col: str, tiebreak: str, groups: list[str] | None = None,
                   out: str = "position", n_rows: int | None = None) -> DataFrame:
    """0-based position of each row ordered by a uniform 60-bit hash column, per group.

    Buckets are the leading bits of the hash, so they are equally full whatever the data.
    """
    groups = list(groups or [])
    n = df.count() if n_rows is None else n_rows
    shift = HASH_BITS - _bucket_bits(n)
    bucket = F.shiftright(F.col(hash_col), shift)
    return _number_in_buckets(df, bucket, [F.col(hash_col), F.col(tiebreak)], groups, out)


def ordered_positions(df: DataFrame, order_col: str, tiebreak: str | None = None,
                      groups: list[str] | None = None, out: str = "position",
                      n_rows: int | None = None) -> DataFrame:
    """0-based position of each row ordered by any numeric column, per group.

    Bucket edges are approximate quantiles of the order column (a bounded list on the driver);
    numbering inside buckets is exact, so positions are exact.
    """
    groups = list(groups or [])
    n = df.count() if n_rows is None else n_rows
    n_buckets = 2 ** _bucket_bits(n)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    edges = df.approxQuantile(order_col, probs, 1.0 / (4 * n_buckets)) if n else []
    splits = _splits(edges)
    keyed = df.withColumn("__okey", F.col(order_col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="__okey", outputCol="__b",
                          handleInvalid="keep").transform(keyed)
    order = [F.col(order_col)] + ([F.col(tiebreak)] if tiebreak else [])
    res = _number_in_buckets(bucketed.drop("__okey"), F.col("__b").cast("int"), order, groups,
                             out)
    return res.drop("__b")


def largest_remainder(counts: dict, share: float) -> dict:
    """Per-class quota of a total of ceil(share * n), floors first, then largest remainders.

    Remaining slots go to the classes with the largest fractional part; ties to the smaller class.
    """
    n = sum(counts.values())
    total = math.ceil(round(share * n, 9))
    exact = {c: total * k / n for c, k in counts.items()} if n else {}
    quota = {c: math.floor(v) for c, v in exact.items()}
    rest = total - sum(quota.values())
    order = sorted(exact, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in order[:rest]:
        quota[c] += 1
    return quota


def running_sums(df: DataFrame, order_col: str, value_cols: list[str],
                 groups: list[str] | None = None, n_rows: int | None = None) -> DataFrame:
    """Sums of ``value_cols`` over all rows strictly before each row in ``order_col`` order
    (per group), as ``before_<col>``. Rows must be unique in (groups, order_col).

    Same bucket scheme as :func:`ordered_positions`: per-bucket totals on a small summary, then
    running sums inside buckets only.
    """
    groups = list(groups or [])
    n = df.count() if n_rows is None else n_rows
    n_buckets = 2 ** _bucket_bits(n)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    edges = df.approxQuantile(order_col, probs, 1.0 / (4 * n_buckets)) if n else []
    splits = _splits(edges)
    keyed = df.withColumn("__okey", F.col(order_col).cast("double"))
    b = Bucketizer(splits=splits, inputCol="__okey", outputCol="__bucket",
                   handleInvalid="keep").transform(keyed).drop("__okey")
    totals = b.groupBy(*groups, "__bucket").agg(*[F.sum(c).alias(f"__t_{c}") for c in value_cols])
    w_off = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "__bucket", *[
        F.coalesce(F.sum(f"__t_{c}").over(w_off), F.lit(0)).alias(f"__o_{c}")
        for c in value_cols])
    w_in = Window.partitionBy(*groups, "__bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    inner = b.select("*", *[F.coalesce(F.sum(c).over(w_in), F.lit(0)).alias(f"__i_{c}")
                            for c in value_cols])
    joined = _with_offsets(inner, offsets, groups)
    return joined.select(*df.columns, *[(F.col(f"__o_{c}") + F.col(f"__i_{c}"))
                                        .alias(f"before_{c}") for c in value_cols])
