"""Choosing a fraud classifier's settings and its alert threshold, from transfers each fit did not see."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import running_sums
from ..operators import metrics, split
from ..operators.boosting import held_out_scores
from ..operators.search import Real, Whole, draw
from ..session import data_tag, fresh_path, output_path, stored
from ..sources.stores import TrialLog
from .transfers import (FEATURES, SEED, TEST_SHARE, deliveries, fit_zero_imputer, prep_transform, score,
                        train_fraud_model)

SETTINGS = {"max_depth": Whole(3, 10), "learning_rate": Real(1e-4, 0.3, log=True), "n_estimators": Whole(50, 1000, step=50),
            "subsample": Real(0.5, 1.0), "colsample_bytree": Real(0.5, 1.0)}
TRIAL_SCHEMA = ("number int, max_depth int, learning_rate double, n_estimators int, subsample double, "
                "colsample_bytree double, cv_f2 double")
TRIALS_AT_ONCE = 10
FOLDS = 5


def _parts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    parts = stored(split.stratified_split(deliveries(spark, root), "txn_id", "isFraud", TEST_SHARE, SEED), "fraud_parts")
    return tuple(parts.where(F.col("split") == part).drop("split") for part in ("train", "test"))


def _as_rows(prepared: DataFrame, fold) -> DataFrame:
    return prepared.select(F.lit(0).alias("part"), F.col("txn_id").alias("key"), F.col("isFraud").alias("label"),
                           fold.alias("fold"), *FEATURES)


def mean_f2(scores: DataFrame) -> dict[int, float]:
    """Mean over folds of F-beta at beta 2 and threshold 0.5, for each setting."""
    alert, fraud = F.col("probability") >= 0.5, F.col("label") == 1
    found = scores.groupBy("number", "fold").agg(F.count_if(alert & fraud).alias("caught"), F.count_if(alert).alias("alerts"),
                                                 F.count_if(fraud).alias("frauds"))
    f2 = F.coalesce(F.try_divide(5 * F.col("caught"), 4 * F.col("frauds") + F.col("alerts")), F.lit(0.0))
    return {r["number"]: r["f2"] for r in found.groupBy("number").agg(F.avg(f2).alias("f2")).collect()}


def fraud_tuning(spark: SparkSession, root: str, n_settings: int = 20) -> DataFrame:
    """Cross-validated F2 of boosted trees for ``n_settings`` settings; the best one is fitted on the whole train part.

    Finished trials are logged, and a later run only tries settings that the log lacks. The refitted model's scores
    of the test part and their metrics are written beside the log.
    """
    base = output_path(spark, "transfers", "tuning", data_tag(spark, root))
    log = TrialLog(spark, f"{base}/trials", TRIAL_SCHEMA)
    train, test = _parts(spark, root)
    _, imputer = fit_zero_imputer(train)
    prepare = prep_transform(imputer)
    folded = split.stratified_kfold(train.select("txn_id", "isFraud"), "txn_id", "isFraud", FOLDS, SEED)
    rows = stored(_as_rows(prepare.transform(train).join(folded.select("txn_id", "fold"), "txn_id"), F.col("fold")), "folds")

    done = {r["number"] for r in log.read().select("number").collect()}
    todo = [{"number": i, **draw(SETTINGS, i, SEED)} for i in range(n_settings) if i not in done]
    for start in range(0, len(todo), TRIALS_AT_ONCE):
        settings = todo[start:start + TRIALS_AT_ONCE]
        f2 = mean_f2(held_out_scores(rows, FEATURES, settings, SEED))
        log.append([(*(s[c] for c in ("number", *SETTINGS)), f2.get(s["number"], 0.0)) for s in settings])

    trials = [r.asDict() for r in log.read().dropDuplicates(["number"]).where(F.col("number") < n_settings).collect()]
    best = min(trials, key=lambda t: (-t["cv_f2"], t["number"]))
    both = _as_rows(prepare.transform(train), F.lit(-1)).unionByName(_as_rows(prepare.transform(test), F.lit(0)))
    refitted = stored(held_out_scores(both, FEATURES, [best], SEED), "refitted_scores")
    flagged = refitted.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))
    counts = metrics.confusion(flagged, "label", "prediction")
    rates = metrics.rates(counts)
    report = [("f2", metrics.fbeta_value(counts, 2)), ("recall", rates["recall"]), ("precision", rates["precision"]),
              ("roc_auc", metrics.roc_auc(refitted, "label", "probability"))]
    flagged.write.mode("overwrite").parquet(f"{base}/refitted_scores")
    spark.createDataFrame(report, "metric string, value double").write.mode("overwrite").parquet(f"{base}/refitted_report")
    return spark.createDataFrame([(*(t[c] for c in ("number", *SETTINGS, "cv_f2")), t is best) for t in trials],
                                 TRIAL_SCHEMA + ", best boolean")


def threshold_table(scores: DataFrame) -> DataFrame:
    """Alerts, caught frauds, precision, recall and F2 at every probability in (isFraud, probability)."""
    levels = stored(scores.groupBy(F.col("probability").alias("threshold")).agg(
        F.count("*").alias("n"), F.count_if(F.col("isFraud") == 1).alias("frauds")), "thresholds")
    rows, frauds = levels.agg(F.sum("n"), F.sum("frauds")).first()
    alerts, caught = F.lit(rows) - F.col("before_n"), F.lit(frauds) - F.col("before_frauds")
    return running_sums(levels, "threshold", ["n", "frauds"]).select(
        "threshold", alerts.cast("long").alias("n_alerts"), caught.cast("long").alias("n_caught"),
        F.try_divide(caught.cast("double"), alerts).alias("precision"),
        F.try_divide(caught.cast("double"), F.lit(frauds)).alias("recall"),
        F.try_divide(5.0 * caught, F.lit(frauds) * 4 + alerts).alias("f2"))


def alert_threshold(spark: SparkSession, root: str) -> DataFrame:
    """What every alert threshold would cost and catch, by models that did not see the transfer.

    Precision, recall and F2 of the test part at the best threshold are written as a report.
    """
    train, test = _parts(spark, root)
    folded = stored(split.stratified_kfold(train, "txn_id", "isFraud", FOLDS, SEED), "fraud_folds")

    def held_out(fold: int) -> DataFrame:
        model = train_fraud_model(folded.where(F.col("fold") != fold).drop("fold"))
        return stored(score(model, folded.where(F.col("fold") == fold).drop("fold")), "held_out_scores")

    with ThreadPoolExecutor(FOLDS + 1) as pool:
        final = pool.submit(train_fraud_model, train)
        first, *rest = pool.map(held_out, range(FOLDS))
        model = final.result()
    for part in rest:
        first = first.unionByName(part)
    table = stored(threshold_table(first), "threshold_table")
    top = table.orderBy(F.desc_nulls_last("f2"), F.desc("threshold")).first()
    if top is None:
        return table.withColumn("best", F.lit(False))
    alerts = score(model, test).withColumn("prediction", (F.col("probability") >= top["threshold"]).cast("int"))
    counts = metrics.confusion(alerts, "isFraud", "prediction")
    rates = metrics.rates(counts)
    spark.createDataFrame([("precision", rates["precision"]), ("recall", rates["recall"]), ("f2", metrics.fbeta_value(counts, 2))],
                          "metric string, value double").write.parquet(fresh_path(spark, "transfers", "threshold_report"))
    return table.withColumn("best", F.col("threshold") == F.lit(top["threshold"]))
