"""Mobile-money transfer jobs over ``transactions``: redelivered rows are counted once per
``txn_id``; zeros in amounts and balances often mean "unknown"; fraud is rare.

Model-ready preparation (zero imputation by chained Bayesian ridge, type one-hot, balance
differences) is fitted on training rows only and saved with the classifier, so batch and
streaming scoring apply exactly the same steps.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.linalg import moments, pearson
from ..operators import metrics, profile, split
from ..operators.boosted_trees import BoostedTrees
from ..operators.fitted import FittedTransform
from ..operators.impute import bayes_solver, chained_impute
from ..session import data_tag, fresh_path, output_path
from ..sources.stores import exists
from ..sources.tables import read_table

AMOUNTS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
# Transfer kinds, in the order of their indicator columns.
TYPES = ["CASH_OUT", "PAYMENT", "CASH_IN", "TRANSFER", "DEBIT"]
SEED = 42
TEST_SHARE = 0.4


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    """One row per txn_id (redelivered copies are identical, so any copy will do)."""
    return read_table(spark, root, "transactions").dropDuplicates(["txn_id"])


def clean_type(col="type"):
    return F.upper(F.trim(F.col(col)))


def zero_profile(spark: SparkSession, root: str) -> DataFrame:
    cols = ["step", *AMOUNTS]
    return profile.zero_profile(deliveries(spark, root), cols)


def _flagged(spark, root):
    return deliveries(spark, root).select("txn_id", "isFraud", "isFlaggedFraud")


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the source's own flag against the label."""
    return metrics.binary_report(_flagged(spark, root), "isFraud", "isFlaggedFraud")


def fbeta(spark: SparkSession, root: str) -> DataFrame:
    c = metrics.confusion(_flagged(spark, root), "isFraud", "isFlaggedFraud")
    return spark.createDataFrame([(b, metrics.fbeta_value(c, b)) for b in (1, 2, 3)],
                                 "beta int, fbeta double")


def macro_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.macro_report(_flagged(spark, root), "isFraud", "isFlaggedFraud")


def drain_score():
    """Share of the payer's funds that the transfer moves: amount / (amount + old balance)."""
    den = F.col("amount") + F.col("oldbalanceOrg")
    return F.when(den == 0, F.lit(0.0)).otherwise(F.col("amount") / den)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    scored = deliveries(spark, root).select("isFraud", F.col("isFlaggedFraud").alias("flag"),
                                            drain_score().alias("drain"))
    aucs = metrics.roc_aucs(scored, "isFraud", ["flag", "drain"])
    return spark.createDataFrame([(s, aucs[s]) for s in ("flag", "drain")],
                                 "score string, auc double")


def log_loss(spark: SparkSession, root: str) -> DataFrame:
    n, ll = metrics.log_loss(deliveries(spark, root).select("isFraud", drain_score().alias("p")),
                             "isFraud", "p")
    return spark.createDataFrame([(n, ll)], "n bigint, log_loss double")


def threshold_labels(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    s = deliveries(spark, root).select("txn_id", drain_score().alias("score"))
    return s.select("txn_id", "score", (F.col("score") >= threshold).cast("int").alias("decision"))


def approx_distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog distinct counts over the full history; small ones exact."""
    df = read_table(spark, root, "transactions")
    return profile.approx_distinct(df, ["type", "nameOrig", "nameDest", "step"])


def split_stratified(spark: SparkSession, root: str) -> DataFrame:
    df = deliveries(spark, root).select("txn_id", "isFraud")
    return split.stratified_split(df, "txn_id", "isFraud", TEST_SHARE, SEED)


def collinear_pairs(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Amount/balance pairs with |r| above the threshold; the first member is dropped from a
    written copy of the table."""
    df = deliveries(spark, root)
    m = moments(df, AMOUNTS)
    rows = []
    for i, a in enumerate(AMOUNTS):
        for b in AMOUNTS[i + 1:]:
            r = pearson(m, a, b)
            if r is not None and abs(r) > threshold:
                rows.append((a, b, r, a))
    dropped = sorted({r[3] for r in rows})
    df.drop(*dropped).write.mode("overwrite").parquet(fresh_path(spark, "transfers", "reduced"))
    return spark.createDataFrame(rows, "col_a string, col_b string, corr double, dropped string")


def _vif_features(df: DataFrame) -> tuple[DataFrame, list[str]]:
    t = clean_type()
    cols = ["step", *AMOUNTS, "isFlaggedFraud"]
    dummies = [(t == v).cast("double").alias(f"type_{v}") for v in TYPES]
    return df.select(*cols, *dummies), [*cols, *[f"type_{v}" for v in TYPES]]


def vif(spark: SparkSession, root: str) -> DataFrame:
    """1 / (1 - R2) of each feature regressed on all others without intercept (uncentred R2)."""
    import numpy as np
    feats_df, feats = _vif_features(deliveries(spark, root))
    m = moments(feats_df, feats)
    # Balances and 0/1 columns differ by many orders of magnitude: solve on a unit diagonal.
    size = np.sqrt(np.diag(m.gram))
    size[size == 0] = 1.0
    g = m.gram / np.outer(size, size)
    rows = []
    for j, name in enumerate(feats):
        others = [k for k in range(len(feats)) if k != j]
        goo, goj = g[np.ix_(others, others)], g[others, j]
        w = np.linalg.lstsq(goo, goj, rcond=None)[0]
        rss = g[j, j] - 2 * w @ goj + w @ goo @ w
        if g[j, j] <= 0 or rss <= 1e-10 * g[j, j]:
            rows.append((name, math.inf))
        else:
            rows.append((name, float(g[j, j] / rss)))
    return spark.createDataFrame(rows, "feature string, vif double")


def payee_history(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """What each transfer's payee received in the ``hours`` before it: transfers, amount and distinct payers.

    Transfers are first added up by payee and hour, so a busy payee is a few hundred rows. A payer counts
    from the hour after a transfer until ``hours`` later, or until the payer's next transfer takes over, so
    running sums of payers who enter and leave give the distinct number. Transfers without a payee or step
    have no history.
    """
    sent = deliveries(spark, root)
    known = sent.where("nameDest is not null and step is not null")
    totals = known.groupBy("nameDest", "step").agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    turns = known.where("nameOrig is not null").select("nameDest", "nameOrig", "step").distinct()
    again = F.lead("step").over(Window.partitionBy("nameDest", "nameOrig").orderBy("step"))
    until = F.least(F.col("step") + hours, F.coalesce(again, F.col("step") + hours))
    payers = turns.withColumn("until", until).select("nameDest", F.inline(F.array(
        F.struct((F.col("step") + 1).alias("step"), F.lit(1).alias("change")),
        F.struct((F.col("until") + 1).alias("step"), F.lit(-1).alias("change")))))
    payers = payers.groupBy("nameDest", "step").agg(F.sum("change").alias("change"))
    by_hour = Window.partitionBy("nameDest").orderBy("step")
    before = by_hour.rangeBetween(-hours, -1)
    history = totals.join(payers, ["nameDest", "step"], "full").select(
        "nameDest", "step", "n", F.sum("n").over(before).alias("n_received"),
        F.sum("total").over(before).alias("amount_received"),
        F.sum("change").over(by_hour.rangeBetween(Window.unboundedPreceding, 0)).alias("n_payers"))
    return (sent.select("txn_id", "nameDest", "step").join(history.where("n is not null").drop("n"), ["nameDest", "step"], "left")
            .select("txn_id", *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in (
                ("n_received", "long"), ("amount_received", "double"), ("n_payers", "long"))]))


def fit_zero_imputer(train: DataFrame) -> tuple[DataFrame, FittedTransform]:
    """Chained Bayesian ridge over the amount columns that hold zeros; zeros count as missing."""
    zeros = train.agg(*[F.count_if(F.col(c) == 0).alias(c) for c in AMOUNTS]).first()
    imputed = [c for c in AMOUNTS if zeros[c] > 0]
    if not imputed:
        return train, FittedTransform.of([])
    preds = {c: [o for o in imputed if o != c] for c in imputed}
    out, model, _ = chained_impute(train, imputed, preds, bayes_solver(), max_rounds=10,
                                   tol=1e-3, zero_missing=True, floor=0.0)
    return out, model


def impute_zeros(spark: SparkSession, root: str) -> DataFrame:
    df = deliveries(spark, root).select("txn_id", *AMOUNTS)
    out, _ = fit_zero_imputer(df)
    return out.select("txn_id", *AMOUNTS)


PREP_COLUMNS = ["txn_id", "step", *AMOUNTS, *[f"type_{v}" for v in TYPES], "old_balance_diff",
                "new_balance_diff", "isFlaggedFraud", "isFraud"]
FEATURES = [c for c in PREP_COLUMNS if c not in ("txn_id", "isFraud")]


def prep_transform(imputer: FittedTransform) -> FittedTransform:
    """Imputation followed by the fixed type encoding and balance differences."""
    t = "upper(trim(type))"
    ops = imputer.ops() + [
        {"op": "expr", "cols": {
            **{f"type_{v}": f"CAST(coalesce({t} = '{v}', false) AS INT)" for v in TYPES},
            "old_balance_diff": "newbalanceOrig - oldbalanceOrg",
            "new_balance_diff": "newbalanceDest - oldbalanceDest"}},
        {"op": "select", "cols": PREP_COLUMNS}]
    return FittedTransform.of(ops)


def fraud_prep(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready transfers; the fitted preparation is saved for scoring new transfers."""
    df = deliveries(spark, root)
    _, imputer = fit_zero_imputer(df)
    prep = prep_transform(imputer)
    prep.write().overwrite().save(fresh_path(spark, "transfers", "prep_model"))
    out = prep.transform(df)
    path = fresh_path(spark, "transfers", "prepared")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


MODEL_DIR = ("transfers", "fraud_model")


def train_fraud_model(train: DataFrame, max_iter: int = 60, max_depth: int = 5,
                      step: float = 0.2, subsample: float = 1.0,
                      feature_share: float = 1.0, seed: int = SEED) -> PipelineModel:
    """Zero imputation fitted on ``train``, then recall-weighted boosted trees.

    ``step`` shrinks each tree's log-odds. Fraud rows are weighted by the class ratio so that the
    loss values a caught fraud as much as all the clean transfers together.
    """
    _, imputer = fit_zero_imputer(train)
    counts = {r["isFraud"]: r["n"] for r in
              train.groupBy("isFraud").agg(F.count(F.lit(1)).alias("n")).collect()}
    ratio = counts.get(0, 1) / max(counts.get(1, 1), 1)
    weight = FittedTransform.of([{"op": "expr", "cols": {
        "__w": f"CASE WHEN isFraud = 1 THEN {float(ratio)!r} ELSE 1.0 END"}}])
    stages = [prep_transform(imputer), weight,
              VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
              BoostedTrees("isFraud", True, max_iter, max_depth, step, subsample, feature_share,
                           weight="__w", seed=seed)]
    return Pipeline(stages=stages).fit(train)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    out = model.transform(df)
    prob = vector_to_array("probability")[1]
    return out.select("txn_id", "isFraud", prob.alias("probability"),
                      (prob >= 0.5).cast("int").alias("prediction"))


def fraud_screening(spark: SparkSession, root: str) -> DataFrame:
    """Held-out fraud scores of a recall-weighted boosted model fitted on the training part."""
    df = deliveries(spark, root)
    parts = split.stratified_split(df, "txn_id", "isFraud", TEST_SHARE, SEED).cache()
    train = parts.where(F.col("split") == "train").drop("split")
    test = parts.where(F.col("split") == "test").drop("split")
    model = train_fraud_model(train)
    model.write().overwrite().save(output_path(spark, *MODEL_DIR, data_tag(spark, root)))
    scored = score(model, test).cache()
    c = metrics.confusion(scored, "isFraud", "prediction")
    r = metrics.rates(c)
    report = [("f2", metrics.fbeta_value(c, 2)), ("f3", metrics.fbeta_value(c, 3)),
              ("recall", r["recall"]), ("precision", r["precision"]),
              ("roc_auc", metrics.roc_auc(scored, "isFraud", "probability"))]
    spark.createDataFrame(report, "metric string, value double").write.mode("overwrite") \
        .parquet(fresh_path(spark, "transfers", "screening_report"))
    return scored


def load_fraud_model(spark: SparkSession, root: str) -> PipelineModel:
    """The saved screening model. :func:`fraud_screening` trains it if none was ever saved; a saved model
    that can't be loaded raises an error."""
    path = output_path(spark, *MODEL_DIR, data_tag(spark, root))
    if not exists(spark, path):
        fraud_screening(spark, root)
    return PipelineModel.load(path)


# ------------------------------------------------------- SQL checks (run by the tests in DuckDB)

_DELIVERIES = "(SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)"
_COUNTS = f"""
SELECT COUNT(*) FILTER (isFraud = 1 AND isFlaggedFraud = 1) AS tp,
       COUNT(*) FILTER (isFraud = 0 AND isFlaggedFraud = 1) AS fp,
       COUNT(*) FILTER (isFraud = 1 AND isFlaggedFraud = 0) AS fn,
       COUNT(*) FILTER (isFraud = 0 AND isFlaggedFraud = 0) AS tn
FROM {_DELIVERIES}"""

FLAG_METRICS_SQL = f"""
WITH c AS ({_COUNTS}),
r AS (SELECT *, CAST(tp + tn AS DOUBLE) / (tp + fp + fn + tn) AS accuracy,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall
      FROM c)
SELECT tp, fp, fn, tn, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM r"""

FLAG_FBETA_SQL = f"""
WITH c AS ({_COUNTS}),
r AS (SELECT CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS p,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS r FROM c)
SELECT CAST(beta AS INTEGER) AS beta,
       CASE WHEN beta * beta * p + r = 0 THEN 0.0
            ELSE (1 + beta * beta) * p * r / (beta * beta * p + r) END AS fbeta
FROM r, (VALUES (1), (2), (3)) AS b(beta)"""

ZERO_SHARE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, COUNT(*) FILTER ({c} = 0) AS n_zero, "
    f"COUNT(*) FILTER ({c} = 0) / COUNT(*) AS share_zero, "
    f"COUNT(*) FILTER ({c} = 0) > 0 AS has_zero FROM {_DELIVERIES}"
    for c in ["step", *AMOUNTS])

PAYEE_HISTORY_SQL = f"""
WITH d AS {_DELIVERIES}
SELECT t.txn_id, COUNT(e.txn_id) AS n_received, COALESCE(SUM(e.amount), 0.0) AS amount_received,
       COUNT(DISTINCT e.nameOrig) AS n_payers
FROM d t LEFT JOIN d e ON e.nameDest = t.nameDest AND e.step BETWEEN t.step - 24 AND t.step - 1
GROUP BY t.txn_id"""

DRAIN_DECISION_SQL = f"""
SELECT txn_id, s AS score, CAST(s >= 0.5 AS INTEGER) AS decision
FROM (SELECT txn_id, CASE WHEN amount + oldbalanceOrg = 0 THEN 0.0
                          ELSE amount / (amount + oldbalanceOrg) END AS s FROM {_DELIVERIES})"""

DRAIN_LOG_LOSS_SQL = f"""
SELECT COUNT(*) AS n, AVG(-(isFraud * ln(p) + (1 - isFraud) * ln(1 - p))) AS log_loss
FROM (SELECT isFraud, least(greatest(CASE WHEN amount + oldbalanceOrg = 0 THEN 0.0
                                           ELSE amount / (amount + oldbalanceOrg) END, 1e-15),
                            1 - 1e-15) AS p FROM {_DELIVERIES})"""

SCORE_AUC_SQL = f"""
WITH d AS (SELECT isFraud AS y, CAST(isFlaggedFraud AS DOUBLE) AS flag,
                  CASE WHEN amount + oldbalanceOrg = 0 THEN 0.0
                       ELSE amount / (amount + oldbalanceOrg) END AS drain FROM {_DELIVERIES}),
l AS (SELECT 'flag' AS score, y, flag AS s FROM d UNION ALL SELECT 'drain', y, drain FROM d),
r AS (SELECT score, y, rank() OVER (PARTITION BY score ORDER BY s)
             + (COUNT(*) OVER (PARTITION BY score, s) - 1) / 2.0 AS rk FROM l)
SELECT score, CASE WHEN SUM(y) = 0 OR SUM(1 - y) = 0 THEN NULL
                   ELSE (SUM(rk) FILTER (y = 1) - SUM(y) * (SUM(y) + 1) / 2.0)
                        / (SUM(y) * SUM(1 - y)) END AS auc
FROM r GROUP BY score"""
