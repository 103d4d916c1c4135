"""Evaluation metrics as aggregates over scored DataFrames.

A metric is computed by one aggregate (confusion counts, sums of errors) whose partial results
combine on the map side; ROC AUC groups scores first and takes distributed running sums over the
distinct scores, so no task holds all rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import running_sums


def confusion(df: DataFrame, truth: str, pred: str, positive: int = 1) -> dict[str, int]:
    t, p = F.col(truth) == positive, F.col(pred) == positive
    row = df.agg(F.count_if(t & p).alias("tp"), F.count_if(~t & p).alias("fp"),
                 F.count_if(t & ~p).alias("fn"), F.count_if(~t & ~p).alias("tn")).first()
    return {k: int(row[k]) for k in ("tp", "fp", "fn", "tn")}


def _div(a: float, b: float) -> float:
    return a / b if b else 0.0


def rates(c: dict[str, int]) -> dict[str, float]:
    n = c["tp"] + c["fp"] + c["fn"] + c["tn"]
    precision = _div(c["tp"], c["tp"] + c["fp"])
    recall = _div(c["tp"], c["tp"] + c["fn"])
    return {"accuracy": _div(c["tp"] + c["tn"], n), "precision": precision, "recall": recall,
            "f1": _div(2 * precision * recall, precision + recall)}


def fbeta_value(c: dict[str, int], beta: float) -> float:
    r = rates(c)
    p, rc = r["precision"], r["recall"]
    return _div((1 + beta ** 2) * p * rc, beta ** 2 * p + rc)


def binary_report(df: DataFrame, truth: str, pred: str) -> DataFrame:
    c = confusion(df, truth, pred)
    r = rates(c)
    return df.sparkSession.createDataFrame(
        [(c["tp"], c["fp"], c["fn"], c["tn"], r["accuracy"], r["precision"], r["recall"],
          r["f1"])],
        "tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, precision double, "
        "recall double, f1 double")


def macro_report(df: DataFrame, truth: str, pred: str, classes=(0, 1)) -> DataFrame:
    rows = []
    for k in classes:
        r = rates(confusion(df, truth, pred, positive=k))
        rows.append((k, r["precision"], r["recall"], r["f1"]))
    means = tuple(sum(r[i] for r in rows) / len(rows) for i in (1, 2, 3))
    rows.append((None, *means))
    return df.sparkSession.createDataFrame(
        rows, "class int, precision double, recall double, f1 double")


def roc_auc(df: DataFrame, truth: str, score: str) -> float | None:
    """P(score of a random positive > that of a random negative), ties counting one half."""
    return roc_aucs(df, truth, [score])[score]


def roc_aucs(df: DataFrame, truth: str, scores: list[str]) -> dict[str, float | None]:
    """ROC AUC of several score columns from one grouped pass and one running sum.

    Rows are first reduced to (score name, distinct value, positives, negatives), so hot score
    values cost nothing extra; running negative counts over the distinct values come from
    bucketed prefix sums, never a single-task window.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(s).alias("name"),
                                         F.col(s).cast("double").alias("s")) for s in scores]))
    long = df.select(F.col(truth).alias("__y"), cells.alias("c")).select("__y", "c.*")
    by_score = long.groupBy("name", "s").agg(F.count_if(F.col("__y") == 1).alias("pos"),
                                             F.count_if(F.col("__y") != 1).alias("neg")).cache()
    cum = running_sums(by_score, "s", ["neg"], groups=["name"])
    res = {r["name"]: r for r in cum.groupBy("name").agg(
        F.sum(F.col("pos") * (F.col("before_neg") + 0.5 * F.col("neg"))).alias("wins"),
        F.sum("pos").alias("p"), F.sum("neg").alias("n")).collect()}
    by_score.unpersist()
    out = {}
    for s in scores:
        r = res.get(s)
        out[s] = None if r is None or not r["p"] or not r["n"] else \
            float(r["wins"]) / (r["p"] * r["n"])
    return out


def log_loss(df: DataFrame, truth: str, prob: str, eps: float = 1e-15) -> tuple[int, float]:
    p = F.least(F.greatest(F.col(prob).cast("double"), F.lit(eps)), F.lit(1 - eps))
    y = F.col(truth).cast("double")
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("ll")).first()
    return int(row["n"]), row["ll"]


def regression_stats(df: DataFrame, truth: str, pred: str) -> dict[str, float | None]:
    """n, MAE, MSE, RMSE and R2 (NULL for a constant truth) from one aggregate."""
    y, p = F.col(truth).cast("double"), F.col(pred).cast("double")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(y - p)).alias("mae"),
                 F.avg((y - p) ** 2).alias("mse"), F.sum((y - p) ** 2).alias("sse"),
                 F.var_pop(y).alias("vy")).first()
    n = int(row["n"])
    sst = (row["vy"] or 0.0) * n
    mse = row["mse"]
    return {"n": n, "mae": row["mae"], "mse": mse,
            "rmse": math.sqrt(mse) if mse is not None else None,
            "r2": (1 - row["sse"] / sst) if sst > 0 else None}


class NegativeValueError(ValueError):
    """Squared log error is undefined for negative values."""


def rmsle(df: DataFrame, truth: str, pred: str) -> tuple[int, float | None]:
    """sqrt(mean((ln(1+p) - ln(1+y))^2)); fails on any negative value."""
    y, p = F.col(truth).cast("double"), F.col(pred).cast("double")
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.count_if((y < 0) | (p < 0)).alias("neg"),
                 F.avg((F.log1p(F.greatest(p, F.lit(0.0))) -
                        F.log1p(F.greatest(y, F.lit(0.0)))) ** 2).alias("msle")).first()
    if row["neg"]:
        raise NegativeValueError(f"{row['neg']} rows have a negative value or prediction")
    return int(row["n"]), (math.sqrt(row["msle"]) if row["msle"] is not None else None)


def rmsle_col(truth: str, pred: str):
    """Squared log error per row, for grouped aggregation."""
    return (F.log1p(F.col(pred).cast("double")) - F.log1p(F.col(truth).cast("double"))) ** 2
