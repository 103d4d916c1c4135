"""Cleaning, imputation and outlier filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import quote
from .fitted import FittedTransform
from .stats import exact_quantiles

# Placeholders that mean "no usable value" in free-text categories: the en dash (U+2013) and the
# phrase 'not supported' (compared after lower-casing).
PLACEHOLDERS = ("–", "not supported")


def normalize_category(col: Column, other: str = "other",
                       placeholders: tuple[str, ...] = PLACEHOLDERS) -> Column:
    """Lower-case; placeholders and NULL become ``other``. Idempotent."""
    low = F.lower(col)
    return F.when(low.isNull() | low.isin(*placeholders), F.lit(other)).otherwise(low)


def fill_text(df: DataFrame, columns: list[str], value: str) -> DataFrame:
    """Every NULL in the listed text columns becomes ``value``."""
    return df.fillna(value, subset=columns)


def fit_mean_imputer(df: DataFrame, columns: list[str]) -> FittedTransform:
    """Mean of each column's non-NULL values over ``df``; NULL means stay NULL."""
    row = df.agg(*[F.avg(F.col(quote(c)).cast("double")).alias(f"m{i}")
                   for i, c in enumerate(columns)]).first()
    values = {c: row[f"m{i}"] for i, c in enumerate(columns)}
    return FittedTransform.of([
        {"op": "cast", "cols": {c: "double" for c in columns}},
        {"op": "fill", "values": values}])


def modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-NULL value per column; ties to the smallest by code point.

    One grouped pass over (column, value) pairs with map-side partial counts, so a hot value
    never lands whole in one task.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                         F.col(quote(c)).cast("string").alias("value"))
                                for c in columns]))
    counts = (df.select(cells.alias("p")).select("p.*").where(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("column").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("mode"))
    found = {r["column"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in columns}


def fit_mode_imputer(df: DataFrame, columns: list[str]) -> FittedTransform:
    return FittedTransform.of([{"op": "fill", "values": modes(df, columns)}])


def sequential_iqr(df: DataFrame, columns: list[str], widths: dict[str, float] | None = None,
                   default_width: float = 1.5, upper_anchor: str = "q3",
                   keep_nulls: bool = False) -> tuple[DataFrame, list[dict]]:
    """Keep rows inside interquartile fences, one column after another.

    Quartiles of each column are recomputed on the rows that survived the previous columns.
    Returns the filtered rows and the fences, which can be applied to other tables with
    :func:`apply_fences`.
    """
    widths = widths or {}
    fences = []
    cur = df
    for c in columns:
        q1, q3 = exact_quantiles(cur, [c], [0.25, 0.75])[c]
        b = widths.get(c, default_width)
        if q1 is None:
            lo = hi = None
        else:
            iqr = q3 - q1
            lo = q1 - b * iqr
            hi = (q1 if upper_anchor == "q1" else q3) + b * iqr
        fences.append({"column": c, "q1": q1, "q3": q3, "low": lo, "high": hi, "width": b})
        cur = apply_fences(cur, [fences[-1]], keep_nulls)
    return cur, fences


def apply_fences(df: DataFrame, fences: list[dict], keep_nulls: bool = False) -> DataFrame:
    cond = F.lit(True)
    for f in fences:
        x = F.col(quote(f["column"])).cast("double")
        if f["low"] is None:
            inside = F.lit(keep_nulls)
        else:
            inside = (x >= F.lit(f["low"])) & (x <= F.lit(f["high"]))
            inside = (x.isNull() & F.lit(keep_nulls)) | F.coalesce(inside, F.lit(False))
        cond = cond & inside
    return df.where(cond)


def distinct_counts(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """Exact distinct non-NULL counts per column from one grouped pass."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                         F.col(quote(c)).cast("double").alias("value"))
                                for c in columns]))
    per = (df.select(cells.alias("p")).select("p.*").where(F.col("value").isNotNull())
           .groupBy("column", "value").agg(F.lit(1).alias("_o"))
           .groupBy("column").agg(F.count(F.lit(1)).alias("n")))
    found = {r["column"]: r["n"] for r in per.collect()}
    return {c: int(found.get(c, 0)) for c in columns}
