"""Hyper-parameter trial analytics over a ``trials`` log: one row per trial with its study,
state, single or multiple objective values, directions and parameters.

Per-study work (running bests, dominance) is bounded by the study size; studies are processed in
parallel by windows partitioned on ``study_name`` or a grouped NumPy kernel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

NUMERIC_PARAMS = ["params_max_depth", "params_learning_rate", "params_n_estimators",
                  "params_subsample", "params_colsample_bytree", "params_n_layers",
                  "params_units", "params_dropout"]
ALL_PARAMS = ["params_max_depth", "params_learning_rate", "params_n_estimators",
              "params_subsample", "params_colsample_bytree", "params_booster",
              "params_n_layers", "params_units", "params_dropout"]
FINISHED = ["COMPLETE", "PRUNED", "FAIL"]
PLANNED_TRIALS = 600


def _trials(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trials")


def _single(df: DataFrame) -> DataFrame:
    return df.where(F.size("objectives") == 1).withColumn(
        "__min", F.col("directions")[0] == "minimize")


def _oriented(col: str = "value"):
    """Value oriented so that smaller is better."""
    return F.when(F.col("__min"), F.col(col)).otherwise(-F.col(col))


def study_overview(spark: SparkSession, root: str) -> DataFrame:
    df = _trials(spark, root)
    single = F.size("objectives") == 1
    complete = F.col("state") == "COMPLETE"
    is_min = F.col("directions")[0] == "minimize"
    busy = F.when(F.col("datetime_complete").isNotNull(),
                  (F.unix_micros("datetime_complete") - F.unix_micros("datetime_start")) / 1e6)
    agg = df.groupBy("study_name").agg(
        F.count(F.lit(1)).alias("n_trials"),
        *[F.count_if(F.col("state") == s).alias(f"n_{s.lower()}")
          for s in ("COMPLETE", "PRUNED", "FAIL", "RUNNING")],
        F.min(F.when(single & complete & is_min, F.col("value"))).alias("__lo"),
        F.max(F.when(single & complete & ~is_min, F.col("value"))).alias("__hi"),
        F.max(F.when(single, F.lit(1)).otherwise(F.lit(0))).alias("__single"),
        F.max(is_min.cast("int")).alias("__ismin"),
        F.min("datetime_start").alias("first_start"),
        F.max("datetime_complete").alias("last_complete"),
        F.coalesce(F.sum(busy), F.lit(0.0)).alias("busy_seconds"))
    best = F.when(F.col("__single") == 1, F.when(F.col("__ismin") == 1, F.col("__lo"))
                  .otherwise(F.col("__hi")))
    return agg.select("study_name", "n_trials", "n_complete", "n_pruned", "n_fail", "n_running",
                      best.alias("best_value"), "first_start", "last_complete", "busy_seconds")


def optimization_history(spark: SparkSession, root: str) -> DataFrame:
    df = _single(_trials(spark, root)).where(F.col("state") == "COMPLETE")
    w = Window.partitionBy("study_name").orderBy("number").rowsBetween(
        Window.unboundedPreceding, 0)
    best = F.when(F.col("__min"), F.min("value").over(w)).otherwise(F.max("value").over(w))
    return df.select("study_name", "number", "value", best.alias("best_so_far"))


def patience_cutoff(spark: SparkSession, root: str, patience: int = 200) -> DataFrame:
    """Trial at which a patience rule would stop each single-objective study.

    A trial improves when strictly better than every earlier complete value. ``consecutive``
    counts non-improving trials since the last improvement; ``total`` never resets.
    """
    df = _single(_trials(spark, root))
    studies = df.select("study_name").distinct()
    done = df.where(F.col("state") == "COMPLETE").withColumn("__v", _oriented())
    w_prev = Window.partitionBy("study_name").orderBy("number").rowsBetween(
        Window.unboundedPreceding, -1)
    w_run = Window.partitionBy("study_name").orderBy("number").rowsBetween(
        Window.unboundedPreceding, 0)
    prev_best = F.min("__v").over(w_prev)
    marked = done.withColumn("__imp", (prev_best.isNull() | (F.col("__v") < prev_best))
                             .cast("int"))
    marked = marked.withColumn("__grp", F.sum("__imp").over(w_run)).withColumn(
        "__idx", F.row_number().over(Window.partitionBy("study_name").orderBy("number")))
    w_grp = Window.partitionBy("study_name", "__grp").orderBy("number")
    marked = marked.withColumn("__consec", F.row_number().over(w_grp) - 1).withColumn(
        "__total", F.col("__idx") - F.col("__grp"))
    stops = marked.groupBy("study_name").agg(
        F.min(F.when(F.col("__consec") == patience, F.col("number"))).alias("stop_consecutive"),
        F.min(F.when(F.col("__total") == patience, F.col("number"))).alias("stop_total"))
    return studies.join(stops, "study_name", "left").select(
        "study_name", F.col("stop_consecutive").cast("int"), F.col("stop_total").cast("int"))


def top_trial_summary(spark: SparkSession, root: str, share: float = 0.1) -> DataFrame:
    df = _single(_trials(spark, root))
    sizes = df.groupBy("study_name").agg(
        F.greatest(F.floor(F.count(F.lit(1)) * share), F.lit(1)).cast("int").alias("__m"))
    done = df.where((F.col("state") == "COMPLETE") & F.col("value").isNotNull()).withColumn(
        "__v", _oriented())
    w = Window.partitionBy("study_name").orderBy("__v", "number")
    top = done.withColumn("__rank", F.row_number().over(w)).join(sizes, "study_name") \
        .where(F.col("__rank") <= F.col("__m"))
    used = top.groupBy("study_name").agg(F.count(F.lit(1)).cast("int").alias("n_top"))
    cells = F.explode(F.array(*[F.struct(F.lit(p).alias("param"),
                                         F.col(p).cast("double").alias("x")) for p in NUMERIC_PARAMS]))
    long = top.select("study_name", "__rank", cells.alias("c")).select(
        "study_name", "__rank", "c.param", "c.x").where(F.col("x").isNotNull())
    stats = long.groupBy("study_name", "param").agg(
        F.min_by("x", "__rank").alias("best_trial_value"), F.min("x").alias("min"),
        F.max("x").alias("max"), F.median("x").alias("median"))
    best_raw = top.where(F.col("__rank") == 1).select(
        "study_name", F.explode(F.array(*[F.struct(F.lit(p).alias("param"),
                                                   F.col(p).cast("double").alias("b"))
                                          for p in NUMERIC_PARAMS])).alias("c")).select(
        "study_name", "c.param", "c.b")
    return (stats.join(best_raw, ["study_name", "param"], "left").join(used, "study_name")
            .select("study_name", "param", F.col("b").alias("best_trial_value"), "min", "max",
                    "median", "n_top"))


def _front(pdf: pd.DataFrame) -> pd.DataFrame:
    """Non-dominated rows of one study; objectives oriented so smaller is better."""
    vals = np.array([list(v) for v in pdf["__vec"]], dtype=float)
    n = len(vals)
    keep = np.ones(n, dtype=bool)
    for s in range(0, n, 256):
        block = vals[s:s + 256]
        le = (vals[None, :, :] <= block[:, None, :]).all(axis=2)
        lt = (vals[None, :, :] < block[:, None, :]).any(axis=2)
        keep[s:s + 256] = ~(le & lt).any(axis=1)
    out = pdf[keep]
    return out[["study_name", "number", "objective_values"]]


def pareto_trials(df: DataFrame) -> DataFrame:
    done = df.where(F.col("state") == "COMPLETE")
    vec = F.when(F.size("objectives") == 1, F.array("value")).otherwise(F.col("values"))
    oriented = F.transform(vec, lambda x, i: F.when(F.col("directions")[i] == "maximize", -x)
                           .otherwise(x))
    prepared = done.select("study_name", "number", vec.alias("objective_values"),
                           oriented.alias("__vec")).where(
        F.col("objective_values").isNotNull() &
        ~F.exists("objective_values", lambda x: x.isNull()))
    return prepared.groupBy("study_name").applyInPandas(
        _front, "study_name string, number int, objective_values array<double>")


def pareto_front(spark: SparkSession, root: str) -> DataFrame:
    return pareto_trials(_trials(spark, root))


def refit_best(spark: SparkSession, root: str) -> DataFrame:
    """Each study's winning trial: best value (single objective) or, on the Pareto front, the
    best first objective; ties to the smaller number."""
    df = _trials(spark, root)
    meta = df.select("study_name", "objectives", "directions").dropDuplicates(["study_name"])
    front = pareto_trials(df).join(meta, "study_name")
    first = F.col("objective_values")[0]
    oriented = F.when(F.col("directions")[0] == "maximize", -first).otherwise(first)
    w = Window.partitionBy("study_name").orderBy(oriented, "number")
    win = front.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
    params = df.select("study_name", "number", *ALL_PARAMS)
    return win.join(params, ["study_name", "number"]).select(
        "study_name", "number", F.col("objectives")[0].alias("objective"),
        first.alias("objective_value"), *ALL_PARAMS)


def param_importance(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Between-group share of value variance per parameter (eta squared), normalised per study.

    Groups are category values for the booster, else equal-width bins (log scale for the
    learning rate), last bin closed.
    """
    df = _single(_trials(spark, root)).where((F.col("state") == "COMPLETE") &
                                             F.col("value").isNotNull())
    cells = [F.struct(F.lit("params_booster").alias("param"), F.col("params_booster")
                      .alias("g"), F.lit(None).cast("double").alias("x"))]
    for p in NUMERIC_PARAMS:
        x = F.log(F.col(p)) if p == "params_learning_rate" else F.col(p).cast("double")
        cells.append(F.struct(F.lit(p).alias("param"), F.lit(None).cast("string").alias("g"),
                              x.alias("x")))
    long = df.select("study_name", "value", F.explode(F.array(*cells)).alias("c")).select(
        "study_name", "value", "c.*").where(F.col("g").isNotNull() | F.col("x").isNotNull())
    rng = long.groupBy("study_name", "param").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"),
        F.count_distinct(F.coalesce(F.col("g"), F.col("x").cast("string"))).alias("nd"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = long.join(rng.where(F.col("nd") >= 2), ["study_name", "param"]).withColumn(
        "grp", F.coalesce(F.col("g"), F.when(width == 0, F.lit(1)).otherwise(
            F.least(F.floor((F.col("x") - F.col("lo")) / width) + 1, F.lit(bins)))
            .cast("string")))
    tot = binned.groupBy("study_name", "param").agg(F.avg("value").alias("mu"),
                                                     F.var_pop("value").alias("vp"),
                                                     F.count(F.lit(1)).alias("n"))
    grp = binned.groupBy("study_name", "param", "grp").agg(F.avg("value").alias("gm"),
                                                           F.count(F.lit(1)).alias("gn"))
    ssb = grp.join(tot, ["study_name", "param"]).groupBy("study_name", "param").agg(
        F.sum(F.col("gn") * (F.col("gm") - F.col("mu")) ** 2).alias("ssb"),
        F.first("vp").alias("vp"), F.first("n").alias("n"))
    eta = ssb.select("study_name", "param", F.when(F.col("vp") > 0, F.col("ssb") /
                                                    (F.col("vp") * F.col("n"))).alias("eta_sq"))
    total = F.sum("eta_sq").over(Window.partitionBy("study_name"))
    return eta.select("study_name", "param", "eta_sq",
                      F.try_divide(F.col("eta_sq"), total).alias("importance"))


def unfinished_trials(log: DataFrame, planned: int = PLANNED_TRIALS) -> DataFrame:
    """Planned trial numbers per study without a finished row; was_started marks RUNNING."""
    studies = log.select("study_name").distinct()
    plan = studies.select("study_name", F.explode(F.sequence(F.lit(0), F.lit(planned - 1)))
                          .alias("number"))
    finished = log.where(F.col("state").isin(*FINISHED)).select("study_name", "number")
    running = log.where(F.col("state") == "RUNNING").select("study_name", "number") \
        .distinct().withColumn("was_started", F.lit(True))
    todo = plan.join(finished, ["study_name", "number"], "left_anti")
    return todo.join(running, ["study_name", "number"], "left").select(
        "study_name", F.col("number").cast("int"),
        F.coalesce("was_started", F.lit(False)).alias("was_started"))


def trial_store_resume(spark: SparkSession, root: str) -> DataFrame:
    return unfinished_trials(_trials(spark, root))


# ------------------------------------------------------- SQL checks (run by the tests in DuckDB)

STUDY_OVERVIEW_SQL = """
SELECT study_name, COUNT(*) AS n_trials,
       COUNT(*) FILTER (state = 'COMPLETE') AS n_complete,
       COUNT(*) FILTER (state = 'PRUNED') AS n_pruned,
       COUNT(*) FILTER (state = 'FAIL') AS n_fail,
       COUNT(*) FILTER (state = 'RUNNING') AS n_running,
       CASE WHEN bool_or(len(objectives) = 1) THEN
            CASE WHEN max(directions[1]) = 'minimize'
                 THEN MIN(value) FILTER (state = 'COMPLETE' AND len(objectives) = 1)
                 ELSE MAX(value) FILTER (state = 'COMPLETE' AND len(objectives) = 1) END
       END AS best_value,
       MIN(datetime_start) AS first_start, MAX(datetime_complete) AS last_complete,
       coalesce(SUM(epoch_us(datetime_complete) - epoch_us(datetime_start)) / 1e6, 0)
         AS busy_seconds
FROM trials GROUP BY study_name"""

RUNNING_BEST_SQL = """
SELECT study_name, number, value,
       CASE WHEN directions[1] = 'minimize'
            THEN MIN(value) OVER (PARTITION BY study_name ORDER BY number)
            ELSE MAX(value) OVER (PARTITION BY study_name ORDER BY number) END AS best_so_far
FROM trials WHERE state = 'COMPLETE' AND len(objectives) = 1"""

UNFINISHED_TRIALS_SQL = """
WITH s AS (SELECT DISTINCT study_name FROM trials),
p AS (SELECT study_name, CAST(n AS INTEGER) AS number FROM s, range(0, 600) AS t(n))
SELECT p.study_name, p.number,
       EXISTS (SELECT 1 FROM trials t WHERE t.study_name = p.study_name
               AND t.number = p.number AND t.state = 'RUNNING') AS was_started
FROM p WHERE NOT EXISTS (SELECT 1 FROM trials t WHERE t.study_name = p.study_name
                         AND t.number = p.number AND t.state IN ('COMPLETE', 'PRUNED', 'FAIL'))"""
