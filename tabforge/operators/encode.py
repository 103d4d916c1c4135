"""Encoders and feature transforms, fitted on training rows and applied to any rows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import quote
from .fitted import FittedTransform

MAX_ONE_HOT = 1000


def binary_flag(col, positive: str = "Y", negative: str = "N"):
    """1 for exactly ``positive``, 0 for exactly ``negative``, NULL otherwise."""
    return F.when(col == F.lit(positive), F.lit(1)).when(col == F.lit(negative), F.lit(0)) \
        .otherwise(F.lit(None)).cast("int")


def category_values(df: DataFrame, columns: list[str],
                    limit: int = MAX_ONE_HOT) -> dict[str, list[str]]:
    """Sorted distinct non-NULL values of each column, from one grouped pass.

    Fails when a column has more than ``limit`` values, which would make a one-hot block too wide.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                         F.col(quote(c)).cast("string").alias("value"))
                                for c in columns]))
    per = (df.select(cells.alias("p")).select("p.*").where(F.col("value").isNotNull())
           .groupBy("column", "value").agg(F.lit(1).alias("_o")))
    capped = per.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.when(F.lit(True), F.col("value")))).alias("values"))
    found = {}
    for r in capped.collect():
        if r["n"] > limit:
            raise ValueError(f"{r['column']} has {r['n']} categories, above {limit}")
        found[r["column"]] = list(r["values"])
    return {c: found.get(c, []) for c in columns}


def fit_ordinal(df: DataFrame, column: str, out: str | None = None,
                drop: bool = False) -> tuple[FittedTransform, list[str]]:
    values = category_values(df, [column])[column]
    return FittedTransform.of([{"op": "ordinal", "col": column, "out": out or column,
                                "values": values, "drop": drop}]), values


def fit_one_hot(df: DataFrame, columns: list[str], prefixes: dict[str, str] | None = None,
                drop: bool = True, order: dict[str, list[str]] | None = None) -> FittedTransform:
    """One 0/1 column per category seen in ``df``; NULL or unseen gives all zeros.

    ``order`` fixes the output order of known categories (values unseen in fitting are left out).
    """
    prefixes = prefixes or {}
    seen = category_values(df, columns)
    ops = []
    for c in columns:
        values = seen[c]
        if order and c in order:
            values = [v for v in order[c] if v in set(seen[c])]
        ops.append({"op": "onehot", "col": c, "prefix": prefixes.get(c, f"{c}_"),
                    "values": values, "drop": drop})
    return FittedTransform.of(ops)


def fit_standard(df: DataFrame, columns: list[str]) -> FittedTransform:
    """(x - mean) / population std over non-NULL values; a constant column gives 0."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(quote(c)).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return FittedTransform.of([{"op": "affine", "cols": {
        c: [row[f"m{i}"], row[f"s{i}"] if row[f"s{i}"] and row[f"s{i}"] > 0 else 0]
        for i, c in enumerate(columns)}}])


def fit_minmax(df: DataFrame, columns: list[str]) -> FittedTransform:
    """(x - min) / (max - min); a constant column gives 0."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(quote(c)).cast("double")
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    cols = {}
    for i, c in enumerate(columns):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        cols[c] = [lo, (hi - lo) if lo is not None and hi > lo else 0]
    return FittedTransform.of([{"op": "affine", "cols": cols}])


def fit_count_lookup(df: DataFrame, column: str, out: str, path: str, kind: str,
                     total: int | None = None) -> FittedTransform:
    """Per-category statistic stored as a (key, value) table and joined at transform time.

    ``kind`` is 'share' (rows with the value / all rows) or 'log1p' (ln(1 + rows with the
    value)). Categories absent from ``df`` get 0.
    """
    counts = df.groupBy(F.col(quote(column)).cast("string").alias("key")).agg(
        F.count(F.lit(1)).alias("n")).where(F.col("key").isNotNull())
    if kind == "share":
        n = df.count() if total is None else total
        value = F.col("n") / F.lit(float(n))
    else:
        value = F.log1p(F.col("n").cast("double"))
    counts.select("key", value.alias("value")).write.mode("overwrite").parquet(path)
    rows = df.sparkSession.read.parquet(path).count()
    return FittedTransform.of([{"op": "lookup", "col": column, "out": out, "path": path,
                                "default": 0.0, "rows": rows}])


def monomials(columns: list[str], degree: int, interaction_only: bool) -> list[tuple[str, ...]]:
    """Monomial terms in the order of the inputs: degree 1, then 2, ... (no bias)."""
    from itertools import combinations_with_replacement
    terms = []
    for d in range(1, degree + 1):
        gen = combinations(columns, d) if interaction_only else \
            combinations_with_replacement(columns, d)
        terms += list(gen)
    return terms


def term_name(term: tuple[str, ...]) -> str:
    if len(term) == 2 and term[0] == term[1]:
        return f"{term[0]}__sq"
    return "__".join(term)


def polynomial(df: DataFrame, columns: list[str], degree: int = 2,
               interaction_only: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Named product columns of the inputs; NULL in any factor gives NULL."""
    cols = [quote(k) for k in (keep or [])]
    exprs = []
    for term in monomials(columns, degree, interaction_only):
        prod = F.col(quote(term[0])).cast("double")
        for t in term[1:]:
            prod = prod * F.col(quote(t)).cast("double")
        exprs.append(prod.alias(term[0] if len(term) == 1 else term_name(term)))
    return df.select(*cols, *exprs)
