"""Profiling operators: gaps, zeros, distinct values, class balance, summaries and histograms.

Each profile is one aggregate over all examined columns (one scan, partial aggregation on the
map side), returned as a long table with a stable schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import quote
from .stats import approx_quantiles, exact_quantiles


def _rows(spark, data: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(data, schema)


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: simple type name, rows, non-null and null counts (NaN counts as missing)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(quote(f.name))
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"n{i}"))
    agg = df.agg(*aggs)
    entries = ", ".join(
        f"{_lit(f.name)}, {_lit(f.dataType.simpleString())}, n{i}"
        for i, f in enumerate(df.schema.fields))
    long = agg.selectExpr("__rows",
                          f"stack({len(df.schema.fields)}, {entries}) AS (column, type, n_null)")
    return long.select(
        "column", "type", F.col("__rows").alias("n_rows"),
        (F.col("__rows") - F.col("n_null")).alias("n_non_null"), "n_null",
        (F.col("n_null") > 0).alias("has_null"))


def _lit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def zero_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows equal to zero (0.0 and -0.0 alike), their share, and whether any."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(quote(c)) == 0).alias(f"z{i}") for i, c in enumerate(columns)]
    entries = ", ".join(f"{_lit(c)}, z{i}" for i, c in enumerate(columns))
    long = df.agg(*aggs).selectExpr("__rows", f"stack({len(columns)}, {entries}) AS (column, n_zero)")
    return long.select("column", F.col("n_zero").cast("long").alias("n_zero"),
                       F.try_divide(F.col("n_zero").cast("double"), F.col("__rows"))
                       .alias("share_zero"),
                       (F.col("n_zero") > 0).alias("has_zero"))


def unpivot_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value) for every cell of the listed columns, NULLs kept."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                         F.col(quote(c)).cast("string").alias("value"))
                                for c in columns]))
    return df.select(pairs.alias("p")).select("p.column", "p.value")


def distinct_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: count of distinct non-NULL values, any NULL, values by code point."""
    cells = unpivot_text(df, columns)
    per_value = cells.groupBy("column", "value").agg(F.lit(1).alias("_one"))
    return (per_value.groupBy("column").agg(
        F.count("value").cast("long").alias("n_distinct"),
        F.max(F.col("value").isNull()).alias("has_null"),
        F.sort_array(F.collect_list("value")).alias("distinct_values")))


def value_counts(df: DataFrame, label: str, dataset: str) -> DataFrame:
    """Count and share of each label value (NULL is its own value) for one dataset."""
    counts = df.groupBy(F.col(quote(label)).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(F.lit(dataset).alias("dataset"), F.col("label").cast("int"),
                         F.col("n").cast("long"), (F.col("n") / total).alias("share"))


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column (NULLs ignored)."""
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(quote(c)).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"),
                 F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    data = []
    for i, c in enumerate(columns):
        std = row[f"s{i}"] if row[f"c{i}"] >= 2 else None
        data.append((c, int(row[f"c{i}"]), row[f"m{i}"], std, row[f"lo{i}"], *qs[c],
                     row[f"hi{i}"]))
    return _rows(spark, data, "column string, count bigint, mean double, std double, "
                              "min double, q25 double, q50 double, q75 double, max double")


def describe_diff(original: DataFrame, cleaned: DataFrame, columns: list[str]) -> DataFrame:
    """Original minus cleaned count, mean, std, min and max per column, ranked by |diff|."""
    stats = ["count", "mean", "std", "min", "max"]

    def long(df: DataFrame, name: str) -> DataFrame:
        d = describe(df, columns)
        entries = ", ".join(f"'{s}', CAST({quote(s)} AS DOUBLE)" for s in stats)
        return d.selectExpr("column", f"stack({len(stats)}, {entries}) AS (stat, {name})")

    both = long(original, "original").join(long(cleaned, "cleaned"), ["column", "stat"])
    both = both.withColumn("diff", F.col("original") - F.col("cleaned"))
    w = Window.orderBy(F.abs("diff").desc_nulls_last(), "column", "stat")
    return both.select("column", "stat", "original", "cleaned", "diff",
                       F.row_number().over(w).alias("rank"))


def box_stats(df: DataFrame, columns: list[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (last values inside the fences) and outlier counts per column."""
    spark = df.sparkSession
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(columns):
        q1, _, q3 = qs[c]
        if q1 is None:
            aggs += [F.lit(None).alias(f"lw{i}"), F.lit(None).alias(f"uw{i}"),
                     F.lit(0).alias(f"nl{i}"), F.lit(0).alias(f"nh{i}")]
            continue
        lo, hi = q1 - whisker * (q3 - q1), q3 + whisker * (q3 - q1)
        x = F.col(quote(c)).cast("double")
        aggs += [F.min(F.when(x >= lo, x)).alias(f"lw{i}"), F.max(F.when(x <= hi, x)).alias(f"uw{i}"),
                 F.count_if(x < lo).alias(f"nl{i}"), F.count_if(x > hi).alias(f"nh{i}")]
    row = df.agg(*aggs).first()
    data = []
    for i, c in enumerate(columns):
        q1, med, q3 = qs[c]
        iqr = None if q1 is None else q3 - q1
        data.append((c, q1, med, q3, iqr, row[f"lw{i}"], row[f"uw{i}"],
                     int(row[f"nl{i}"] or 0), int(row[f"nh{i}"] or 0)))
    return _rows(spark, data, "column string, q1 double, median double, q3 double, iqr double, "
                              "lower_whisker double, upper_whisker double, n_low bigint, "
                              "n_high bigint")


def equal_width_bins(df: DataFrame, value: str, bins: int = 50,
                     extra: dict | None = None) -> DataFrame:
    """Equal-width histogram between min and max, empty bins included, last bin closed.

    ``extra`` maps output names to aggregate columns computed per bin (NULL for empty bins).
    """
    spark = df.sparkSession
    x = F.col(quote(value)).cast("double")
    vals = df.where(x.isNotNull())
    lo, hi = vals.agg(F.min(x), F.max(x)).first()
    extra = extra or {}
    if lo is None:
        empty = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
        return empty.select("bin", F.lit(None).cast("double").alias("bin_low"),
                            F.lit(None).cast("double").alias("bin_high"),
                            F.lit(0).cast("long").alias("n"),
                            *[F.lit(None).cast("double").alias(k) for k in extra])
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(1)
    else:
        raw = F.least(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins))
        raw = F.greatest(raw, F.lit(1))
        low_edge = F.lit(lo) + (raw - 1) * F.lit(width)
        high_edge = F.lit(lo) + raw * F.lit(width)
        b = (F.when(x < low_edge, raw - 1)
             .when((x >= high_edge) & (raw < bins), raw + 1).otherwise(raw))
    counted = vals.groupBy(b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), *[agg.alias(k) for k, agg in extra.items()])
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counted, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_low"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_high"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"), *extra.keys()))


def pair_aggregate(df: DataFrame, columns: list[str], label: str | None = None) -> DataFrame:
    """Row count (and label sum) for every value pair of every ordered pair of columns.

    All column pairs are exploded into one (col_a, col_b, value_a, value_b) stream and counted
    by a single partially-aggregated groupBy; NULL in either column skips the pair.
    """
    pairs = []
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.col(quote(a)).cast("string").alias("value_a"),
                                  F.col(quote(b)).cast("string").alias("value_b")))
    lab = [F.col(quote(label)).alias("__y")] if label else []
    long = df.select(F.explode(F.array(*pairs)).alias("p"), *lab).select("p.*", *(
        ["__y"] if label else []))
    long = long.where(F.col("value_a").isNotNull() & F.col("value_b").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if label:
        aggs.append(F.coalesce(F.sum("__y"), F.lit(0)).cast("long").alias("label_sum"))
    return long.groupBy("col_a", "col_b", "value_a", "value_b").agg(*aggs)


def low_cardinality(df: DataFrame, columns: list[str], limit: int = 10) -> DataFrame:
    """Columns with at most ``limit`` distinct non-NULL values.

    A cheap HyperLogLog screen over all columns keeps only plausible candidates; their exact
    distinct counts come from one grouped pass.
    """
    spark = df.sparkSession
    est = df.agg(*[F.approx_count_distinct(quote(c), 0.05).alias(f"a{i}")
                   for i, c in enumerate(columns)]).first()
    cands = [c for i, c in enumerate(columns) if est[f"a{i}"] <= 4 * limit + 10]
    if not cands:
        return _rows(spark, [], "column string, n_distinct bigint")
    cells = unpivot_text(df, cands).where(F.col("value").isNotNull()).distinct()
    counts = cells.groupBy("column").agg(F.count(F.lit(1)).cast("long").alias("n_distinct"))
    return counts.where(F.col("n_distinct") <= limit)


def approx_distinct(df: DataFrame, columns: list[str], rsd: float = 0.02,
                    exact_below: int = 1000) -> DataFrame:
    """HyperLogLog distinct counts; columns estimated under ``exact_below`` are counted exactly.

    A relative standard deviation of 2% keeps estimates within 5% with about 98% probability.

    Small cardinalities are where a relative error bound is weakest, and exact counting is cheap
    there because the per-value groups are few.
    """
    spark = df.sparkSession
    est = df.agg(*[F.approx_count_distinct(quote(c), rsd).alias(f"a{i}")
                   for i, c in enumerate(columns)]).first()
    small = [c for i, c in enumerate(columns) if est[f"a{i}"] <= exact_below]
    exact = {}
    if small:
        cells = unpivot_text(df, small).where(F.col("value").isNotNull())
        exact = {r["column"]: r["n"] for r in
                 cells.groupBy("column", "value").agg(F.lit(1).alias("_o"))
                 .groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    data = [(c, int(exact.get(c, 0)) if c in small else int(est[f"a{i}"]))
            for i, c in enumerate(columns)]
    return _rows(spark, data, "column string, approx_distinct bigint")


def approx_fences(df: DataFrame, columns: list[str], widths: dict[str, float],
                  default_width: float = 1.5) -> DataFrame:
    """Approximate quartiles and IQR fences per column for screening at scale."""
    spark = df.sparkSession
    qs = approx_quantiles(df, columns, [0.25, 0.75])
    data = []
    for c in columns:
        q1, q3 = qs[c]
        b = widths.get(c, default_width)
        data.append((c, q1, q3, None if q1 is None else q1 - b * (q3 - q1),
                     None if q1 is None else q3 + b * (q3 - q1)))
    return _rows(spark, data, "column string, q1 double, q3 double, fence_low double, "
                              "fence_high double")


def repeated_rows(df: DataFrame) -> DataFrame:
    """Each distinct row (NULL equal to NULL) with its number of copies."""
    return df.groupBy(*[quote(c) for c in df.columns]).agg(
        F.count(F.lit(1)).cast("long").alias("copies"))
