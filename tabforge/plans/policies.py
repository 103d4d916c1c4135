"""Insurance premium jobs over ``policies`` (numeric and categorical gaps, a right-skewed
``premium_amount`` target that is NULL on rows to be priced).

Training rows are priced policies. Imputers, encoders, scalers and models are fitted on them
(or on their training part) and applied unchanged to every other row. Boosted trees fit
ln(1 + premium) with squared error, which is squared log error on the original scale.
"""

from __future__ import annotations

import math
import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.linalg import components_for, moments, principal_axes, ridge
from ..operators import clean, encode, metrics, profile, select, split
from ..operators.boosted_trees import BoostedTrees
from ..operators.fitted import FittedTransform
from ..operators.neighbors import local_outlier_factor
from ..session import data_tag, fresh_path, output_path
from ..sources.stores import TrialLog
from ..sources.tables import SCHEMAS, read_table

NUMERIC = ["age", "annual_income", "number_of_dependents", "health_score", "previous_claims",
           "vehicle_age", "credit_score", "insurance_duration"]
CATEGORICAL = ["gender", "marital_status", "education_level", "occupation", "location",
               "policy_type", "customer_feedback", "smoking_status", "exercise_frequency",
               "property_type"]
ONE_HOT = ["policy_type", "location", "property_type", "smoking_status"]
TARGET = "premium_amount"
SEED = 42
# Two-sided 95% normal quantile.
Z_95 = 1.959963984540054
LOF_NEIGHBOURS = 35
LOF_CUTOFF = 1.5


def _policies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "policies")


def _priced(df: DataFrame) -> DataFrame:
    return df.where(F.col(TARGET).isNotNull())


def ingest_policies(spark: SparkSession, root: str) -> DataFrame:
    """Checked read with the declared schema (NaN to NULL) written as a typed table."""
    path = fresh_path(spark, "policies", "typed")
    _policies(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_profile(spark.read.schema(SCHEMAS["policies"]).parquet(
        f"{root.rstrip('/')}/policies.parquet"))


def _mean_filled(df: DataFrame) -> tuple[DataFrame, FittedTransform]:
    imputer = clean.fit_mean_imputer(_priced(df), NUMERIC)
    return imputer.transform(df), imputer


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    filled, _ = _mean_filled(_policies(spark, root))
    return filled.select("id", *NUMERIC, TARGET)


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    df = _policies(spark, root)
    return clean.fit_mode_imputer(_priced(df), CATEGORICAL).transform(df).select(
        "id", *CATEGORICAL)


def cast_discrete(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Features with at most ``limit`` distinct values after mean filling are truncated to
    whole numbers; the truncated table is written as a side output."""
    filled, _ = _mean_filled(_policies(spark, root))
    counts = clean.distinct_counts(filled, NUMERIC)
    cast = [c for c in NUMERIC if counts[c] <= limit]
    filled.select(*[F.col(c).cast("long").alias(c) if c in cast else F.col(c)
                    for c in filled.columns]).write.mode("overwrite").parquet(
        fresh_path(spark, "policies", "discrete"))
    return spark.createDataFrame([(c, counts[c], c in cast) for c in NUMERIC],
                                 "feature string, n_distinct bigint, cast boolean")


def encode_one_hot(spark: SparkSession, root: str) -> DataFrame:
    df = _policies(spark, root)
    model = encode.fit_one_hot(_priced(df), ONE_HOT)
    out = model.transform(df)
    return out.select("id", *[c for c in out.columns if any(c.startswith(f"{p}_")
                                                            for p in ONE_HOT)])


def scale_minmax(spark: SparkSession, root: str) -> DataFrame:
    filled, _ = _mean_filled(_policies(spark, root))
    scaler = encode.fit_minmax(_priced(filled), NUMERIC)
    return scaler.transform(filled).select("id", *NUMERIC)


def select_top_n(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    filled, _ = _mean_filled(_policies(spark, root))
    tc = select.target_corr(spark, _priced(filled), NUMERIC, TARGET)
    return tc.where(F.col("rank") <= n)


def histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    return profile.equal_width_bins(_priced(_policies(spark, root)), TARGET, bins)


def split_random(spark: SparkSession, root: str) -> DataFrame:
    return split.random_split(_priced(_policies(spark, root)).select("id"), "id", 0.2, SEED)


def _baseline(spark: SparkSession, root: str) -> DataFrame:
    """Priced policies with p = mean premium of their policy type (NULL type is a group)."""
    df = _priced(_policies(spark, root)).select("id", "policy_type", TARGET)
    means = df.groupBy(F.col("policy_type").alias("__t")).agg(F.avg(TARGET).alias("p"))
    small = means.count() <= 100_000
    joined = df.join(F.broadcast(means) if small else means,
                     F.col("policy_type").eqNullSafe(F.col("__t")))
    return joined.select("id", "policy_type", F.col(TARGET).alias("y"), "p")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    r = metrics.regression_stats(_baseline(spark, root), "y", "p")
    return spark.createDataFrame([(r["n"], r["mae"], r["mse"], r["rmse"], r["r2"])],
                                 "n bigint, mae double, mse double, rmse double, r2 double")


def rmsle(spark: SparkSession, root: str) -> DataFrame:
    n, v = metrics.rmsle(_baseline(spark, root), "y", "p")
    return spark.createDataFrame([(n, v)], "n bigint, rmsle double")


def residual_report(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    b = _baseline(spark, root).withColumn("r", F.col("y") - F.col("p"))
    return profile.equal_width_bins(b, "r", bins, extra={"mean_prediction": F.avg("p")})


def prediction_interval(spark: SparkSession, root: str, z: float = Z_95) -> DataFrame:
    b = _baseline(spark, root).withColumn("r", F.col("y") - F.col("p"))
    s = b.agg(F.stddev_pop("r")).first()[0]
    cov = b.agg(F.avg(((F.col("y") >= F.col("p") - z * s) &
                       (F.col("y") <= F.col("p") + z * s)).cast("double"))).first()[0]
    return spark.createDataFrame([(z, s, cov)], "z double, residual_std double, coverage double")


def lof_filter(spark: SparkSession, root: str) -> DataFrame:
    """LOF (k = 35, unscaled mean-filled features) of every priced policy; inliers written."""
    filled, _ = _mean_filled(_policies(spark, root))
    priced = _priced(filled).cache()
    scores = local_outlier_factor(priced, "id", NUMERIC, LOF_NEIGHBOURS).select(
        "id", "lof", (F.col("lof") <= LOF_CUTOFF).alias("inlier")).cache()
    priced.join(scores.where("inlier").select("id"), "id", "left_semi").write.mode(
        "overwrite").parquet(fresh_path(spark, "policies", "inliers"))
    return scores


# ------------------------------------------------------------------ boosted premium models

def fit_features(train: DataFrame) -> tuple[FittedTransform, list[str]]:
    """Mean and mode imputation, one-hot categories; returns the transform and feature names."""
    mean = clean.fit_mean_imputer(train, NUMERIC)
    mode = clean.fit_mode_imputer(train, CATEGORICAL)
    onehot = encode.fit_one_hot(mode.transform(train), CATEGORICAL, drop=False)
    names = list(NUMERIC) + [f"{op['prefix']}{v}" for op in onehot.ops() for v in op["values"]]
    ops = mean.ops() + mode.ops() + onehot.ops()
    ops.append({"op": "expr", "cols": {"__y": f"ln(1 + {TARGET})"}})
    return FittedTransform.of(ops), names


def gbt(rounds: int, depth: int = 5, step: float = 0.1, subsample: float = 1.0,
        seed: int = SEED) -> BoostedTrees:
    return BoostedTrees("__y", False, rounds, depth, step, subsample, seed=seed)


def fit_premium_model(train: DataFrame, rounds: int = 60, depth: int = 3, step: float = 0.1,
                      subsample: float = 1.0) -> tuple[PipelineModel, list[str]]:
    prep, names = fit_features(train)
    pipe = Pipeline(stages=[prep, VectorAssembler(inputCols=names, outputCol="features",
                                                  handleInvalid="keep"),
                            gbt(rounds, depth, step, subsample)])
    return pipe.fit(train), names


def predict_premium(model: PipelineModel, df: DataFrame) -> DataFrame:
    out = model.transform(df)
    return out.select(*df.columns, F.greatest(F.expm1("prediction"), F.lit(0.0))
                      .alias("prediction"))


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """Every policy priced by a model and by the same model saved and loaded again, both from the raw columns."""
    policies = _policies(spark, root)
    fitted, _ = fit_premium_model(_priced(policies))
    path = fresh_path(spark, "policies", "stored_model")
    fitted.write().save(path)
    loaded = PipelineModel.load(path)
    raw = policies.withColumn("raw", F.struct(*policies.columns))
    first = predict_premium(fitted, raw).select("raw.*", F.col("prediction").alias("fitted_prediction"))
    return predict_premium(loaded, first).select(
        "id", "fitted_prediction", F.col("prediction").alias("loaded_prediction"),
        (F.col("fitted_prediction") == F.col("prediction")).alias("identical"))


def _holdout(spark, root):
    df = _priced(_policies(spark, root))
    parts = split.random_split(df, "id", 0.2, SEED).cache()
    return parts.where(F.col("split") == "train").drop("split"), \
        parts.where(F.col("split") == "test").drop("split")


def stopping_round(errors: list[float], patience: int) -> int | None:
    """Rounds built until ``patience`` of them passed without a lower error; None if that never
    happened."""
    best = 0
    for i, error in enumerate(errors):
        if error < errors[best]:
            best = i
        elif i - best == patience:
            return i + 1
    return None


def early_stopped(train: DataFrame, patience: int = 10, depth: int = 3, step: float = 0.1,
                  first_rounds: int = 64):
    """Boosting curve with a validation part of ``train``, built until ``patience`` rounds bring no
    lower validation error; the best round and the model refit to it.

    Boosting cannot be resumed, so a curve that is still falling is built anew with twice the
    rounds. Returns (model, curve rows, best round)."""
    parts = split.random_split(train, "id", 0.2, f"{SEED}:valid", labels=("valid", "fit"))
    parts = parts.cache()
    fit, valid = parts.where(F.col("split") == "fit"), parts.where(F.col("split") == "valid")
    prep, names = fit_features(fit)
    asm = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep")
    fit_x = asm.transform(prep.transform(fit)).cache()
    valid_x = asm.transform(prep.transform(valid)).cache()
    built, rounds = None, first_rounds
    while built is None:
        full = gbt(rounds, depth, step).fit(fit_x)
        va = full.errors_by_round(valid_x, "__y")
        built, rounds = stopping_round(va, patience), 2 * rounds
    tr = full.errors_by_round(fit_x, "__y")
    best = int(np.argmin(va[:built])) + 1
    curve = [(r + 1, math.sqrt(tr[r]), math.sqrt(va[r]), r + 1 == best) for r in range(built)]
    final = gbt(best, depth, step).fit(fit_x)
    model = PipelineModel(stages=[prep, asm, final])
    return model, curve, best


def boosted_regression(spark: SparkSession, root: str) -> DataFrame:
    train, test = _holdout(spark, root)
    model, _, _ = early_stopped(train)
    return predict_premium(model, test).select("id", TARGET, "prediction")


def learning_curve(spark: SparkSession, root: str) -> DataFrame:
    train, _ = _holdout(spark, root)
    _, curve, _ = early_stopped(train)
    return spark.createDataFrame(curve, "round int, train_rmsle double, valid_rmsle double, "
                                        "is_best boolean")


def feature_importance(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Normalised split-gain shares of the boosted premium model on all priced policies."""
    model, names = fit_premium_model(_priced(_policies(spark, root)))
    imp = model.stages[-1].importances()
    ranked = sorted(zip(names, imp), key=lambda t: (-t[1], t[0]))[:top]
    return spark.createDataFrame([(n, float(v), i + 1) for i, (n, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


SEARCH_SCHEMA = ("number int, rounds int, depth int, step double, subsample double, "
                 "cv_rmsle double")


def draw_settings(n: int, seed: int = SEED) -> list[dict]:
    """Seeded random search space: rounds 10..30 by 10, depth 2..5, log-uniform step
    0.05..0.3, subsample 0.6..1."""
    rng = random.Random(seed)
    return [{"number": i, "rounds": rng.choice([10, 20, 30]),
             "depth": rng.randint(2, 5),
             "step": math.exp(rng.uniform(math.log(0.05), math.log(0.3))),
             "subsample": rng.uniform(0.6, 1.0)} for i in range(n)]


def cv_rmsle(fold_data: list[tuple[DataFrame, DataFrame]], s: dict) -> float:
    """Mean RMSLE over folds of already prepared pairs: training blocks and validation rows."""
    scores = []
    for train_x, valid_x in fold_data:
        model = gbt(s["rounds"], s["depth"], s["step"], s["subsample"]).fit_blocks(train_x)
        pred = model.transform(valid_x).select(
            F.col(TARGET), F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("p"))
        scores.append(metrics.rmsle(pred, TARGET, "p")[1])
    return float(np.mean(scores))


def prepared_folds(train: DataFrame, k: int = 5) -> list[tuple[DataFrame, DataFrame]]:
    """Per fold: features fitted on the other folds, assembled and cached once for all trials."""
    folded = split.kfold(train, "id", k, SEED).cache()
    out = []
    for f in range(k):
        tr, va = folded.where(F.col("fold") != f), folded.where(F.col("fold") == f)
        prep, names = fit_features(tr)
        asm = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep")
        out.append((gbt(1).blocks(asm.transform(prep.transform(tr))).cache(),
                    asm.transform(prep.transform(va)).select("features", "__y", TARGET).cache()))
    return out


def search(spark: SparkSession, train: DataFrame, n_settings: int, log: TrialLog,
           parallel: int = 8) -> list[dict]:
    """Random search by 5-fold CV RMSLE; each finished trial is appended to the durable log and
    trials already in the log are not rerun."""
    done = {r["number"]: r.asDict() for r in log.read().collect()}
    todo = [s for s in draw_settings(n_settings) if s["number"] not in done]
    folds = prepared_folds(train) if todo else []

    def run(s):
        score = cv_rmsle(folds, s)
        log.append([(s["number"], s["rounds"], s["depth"], s["step"], s["subsample"], score)])
        return {**s, "cv_rmsle": score}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        finished = list(pool.map(run, todo))
    return sorted(list(done.values()) + finished, key=lambda r: r["number"])


def premium_regression(spark: SparkSession, root: str, n_settings: int = 20) -> DataFrame:
    """Search on a seeded 80% (held-out report on the rest), refit the winner on all priced
    policies, save it and price every unpriced policy (export written with a header)."""
    base = output_path(spark, "policies", "premium", data_tag(spark, root))
    train, test = _holdout(spark, root)
    trials = search(spark, train, n_settings, TrialLog(spark, f"{base}/trials", SEARCH_SCHEMA))
    best = min(trials, key=lambda r: (r["cv_rmsle"], r["number"]))
    args = (best["rounds"], best["depth"], best["step"], best["subsample"])
    model, _ = fit_premium_model(train, *args)
    held = predict_premium(model, test)
    r = metrics.regression_stats(held, TARGET, "prediction")
    report = [(k, float(r[k])) for k in ("mae", "mse", "rmse", "r2") if r[k] is not None]
    report.append(("rmsle", metrics.rmsle(held, TARGET, "prediction")[1]))
    spark.createDataFrame(report, "metric string, value double").write.mode("overwrite") \
        .parquet(f"{base}/holdout_report")
    df = _policies(spark, root)
    final, _ = fit_premium_model(_priced(df), *args)
    final.write().overwrite().save(f"{base}/model")
    out = predict_premium(final, df.where(F.col(TARGET).isNull())).select(
        "id", F.col("prediction").alias(TARGET))
    out.write.mode("overwrite").option("header", True).csv(f"{base}/export")
    return out


def premium_residual_stack(spark: SparkSession, root: str) -> DataFrame:
    """Base model plus a model of its signed residuals; held-out RMSLE per residual weight."""
    train, test = _holdout(spark, root)
    base, _ = fit_premium_model(train)
    tr = predict_premium(base, train).withColumnRenamed("prediction", "base")
    prep, names = fit_features(train)
    asm = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep")
    res_train = asm.transform(prep.transform(tr)).withColumn(
        "__y", F.col(TARGET) - F.col("base"))
    res_model = gbt(30, 4, 0.1).fit(res_train)
    te = predict_premium(base, test).withColumnRenamed("prediction", "base")
    te = res_model.transform(asm.transform(prep.transform(te))).select(
        TARGET, "base", F.col("prediction").alias("res")).cache()
    weights = [0.1, 0.3, 0.5, 0.7, 0.9, 1.0]
    aggs = [F.avg((F.log1p(F.greatest(F.col("base") + w * F.col("res"), F.lit(0.0))) -
                   F.log1p(TARGET)) ** 2).alias(f"w{i}") for i, w in enumerate(weights)]
    aggs.append(F.avg((F.log1p("base") - F.log1p(TARGET)) ** 2).alias("b"))
    row = te.agg(*aggs).first()
    base_r = math.sqrt(row["b"])
    vals = [math.sqrt(row[f"w{i}"]) for i in range(len(weights))]
    best = min(range(len(weights)), key=lambda i: (vals[i], weights[i]))
    return spark.createDataFrame(
        [(w, v, base_r, 100 * (base_r - v) / base_r if base_r else None, i == best)
         for i, (w, v) in enumerate(zip(weights, vals))],
        "weight double, rmsle double, base_rmsle double, gain_pct double, best boolean")


def premium_linear_sweep(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Mean 5-fold RMSLE of least squares on the top-n correlated features, n = 1..10.

    Min-max scaling is affine, so it leaves least-squares predictions unchanged; each fold's
    fit comes from the training folds' moments (one grouped pass), and all n and folds are
    scored in one aggregate.
    """
    filled, _ = _mean_filled(_policies(spark, root))
    train = _priced(filled)
    ranked = [f for f, _ in select.ranked_features(spark, train, NUMERIC, TARGET)]
    folded = split.kfold(train, "id", k, SEED).cache()
    per_fold = {}
    for f in range(k):
        per_fold[f] = moments(folded.where(F.col("fold") != f), [*ranked, TARGET])
    sizes = list(range(1, min(10, len(ranked)) + 1))
    aggs = []
    for n in sizes:
        feats = ranked[:n]
        pred = None
        for f in range(k):
            b, w = ridge(per_fold[f], feats, TARGET, 0.0)
            p = F.lit(b)
            for c, wi in zip(feats, w):
                p = p + F.lit(float(wi)) * F.col(c)
            pred = F.when(F.col("fold") == f, p) if pred is None else pred.when(
                F.col("fold") == f, p)
        p = F.greatest(pred, F.lit(0.0))
        aggs.append(F.avg((F.log1p(p) - F.log1p(TARGET)) ** 2).alias(f"n{n}"))
    rows = folded.groupBy("fold").agg(*aggs).collect()
    out = []
    for n in sizes:
        out.append((n, ",".join(ranked[:n]),
                    float(np.mean([math.sqrt(r[f"n{n}"]) for r in rows]))))
    return spark.createDataFrame(out, "n_features int, features string, cv_rmsle double")


def pca_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Test MAE of least squares on the first k principal components (k = 1..10), components
    and standardisation fitted on the training part only."""
    filled, _ = _mean_filled(_policies(spark, root))
    df = _priced(filled)
    parts = split.random_split(df, "id", 0.2, SEED).cache()
    train = parts.where(F.col("split") == "train")
    test = parts.where(F.col("split") == "test")
    m = moments(train, [*NUMERIC, TARGET])
    cov = m.centred() / m.n
    p = len(NUMERIC)
    sd = m.spread()[:p]
    keep = [i for i in range(p) if sd[i] > 0]
    mu = m.mean()
    czz = cov[np.ix_(keep, keep)] / np.outer(sd[keep], sd[keep])
    czy = cov[keep, p] / sd[keep]
    vals, vecs = principal_axes(czz)
    total = vals.sum()
    z = [(F.col(NUMERIC[i]) - float(mu[i])) / float(sd[i]) for i in keep]
    comps = []
    for j in range(len(keep)):
        s = F.lit(0.0)
        for a, zi in enumerate(z):
            s = s + F.lit(float(vecs[a, j])) * zi
        comps.append(s)
    rows, aggs = [], []
    ks = list(range(1, min(10, len(keep)) + 1))
    for k in ks:
        beta = [(vecs[:, j] @ czy) / vals[j] if vals[j] > 0 else 0.0 for j in range(k)]
        pred = F.lit(float(mu[p]))
        for j in range(k):
            pred = pred + F.lit(float(beta[j])) * comps[j]
        aggs.append(F.avg(F.abs(F.col(TARGET) - pred)).alias(f"k{k}"))
    res = test.agg(*aggs).first()
    for k in ks:
        rows.append((k, float(vals[:k].sum() / total) if total > 0 else None, res[f"k{k}"]))
    return spark.createDataFrame(rows, "n_components int, explained_variance double, "
                                       "test_mae double")


def premium_prep(spark: SparkSession, root: str) -> DataFrame:
    """Raw policies to a numeric training table (mean/mode imputed, LOF inliers only, one-hot
    categories, features with |corr| >= 0.01 to the premium) and a matching scoring table."""
    df = _policies(spark, root)
    priced = _priced(df)
    prep, names = fit_features(priced)
    lof = lof_filter(spark, root).where("inlier").select("id")
    train = prep.transform(priced.join(lof, "id", "left_semi")).cache()
    ranked = select.ranked_features(spark, train, names, TARGET)
    chosen = [f for f, c in ranked if c is not None and abs(c) >= 0.01]
    scoring = prep.transform(df.where(F.col(TARGET).isNull()))
    base = fresh_path(spark, "policies", "prepared")
    scoring.select("id", *chosen).write.mode("overwrite").parquet(f"{base}/scoring")
    out = train.select("id", *chosen, TARGET)
    out.write.mode("overwrite").parquet(f"{base}/training")
    return spark.read.parquet(f"{base}/training")


def drop_collinear(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Training and scoring features of policies without the first member of every collinear pair.

    Gaps are filled and pairs are found on priced policies only. Both tables are written, with the same columns in
    the same order; the result holds one row for each policy and remaining feature. Where two feature names differ
    only in case, the later one's column has its place among all features added.
    """
    df = _policies(spark, root)
    priced = _priced(df)
    mode = clean.fit_mode_imputer(priced, CATEGORICAL)
    seen = encode.category_values(mode.transform(priced), CATEGORICAL)
    filled = mode.transform(clean.fit_mean_imputer(priced, NUMERIC).transform(df))
    features = [(c, F.col(c).cast("double")) for c in NUMERIC]
    features += [(f"{c}_{v}", F.col(c).eqNullSafe(F.lit(v)).cast("double")) for c in CATEGORICAL for v in seen[c]]
    dropped = select.first_of_pairs(_priced(filled), [x for _, x in features], threshold)
    kept = [f for i, f in enumerate(features) if i not in dropped]

    taken, columns = {"id", TARGET}, []
    for i, (name, x) in enumerate(kept):
        column = f"{name}_{i}" if name.lower() in taken else name
        taken.add(column.lower())
        columns.append(x.alias(column))
    base = fresh_path(spark, "policies", "without_collinear")
    _priced(filled).select("id", *columns, TARGET).write.parquet(f"{base}/training")
    filled.where(F.col(TARGET).isNull()).select("id", *columns).write.parquet(f"{base}/scoring")

    cells = F.posexplode(F.array(*[F.struct(F.lit(name).alias("feature"), x.alias("value")) for name, x in kept]))
    part = F.when(F.col(TARGET).isNull(), "scoring").otherwise("training")
    return filled.select(part.alias("part"), "id", cells.alias("position", "cell")).select(
        "part", "id", "position", "cell.feature", "cell.value")


# ------------------------------------------------------- SQL checks (run by the tests in DuckDB)

MEAN_FILLED_SQL = "WITH m AS (SELECT " + ", ".join(
    f"AVG({c}) FILTER (premium_amount IS NOT NULL) AS m_{c}" for c in NUMERIC) + \
    " FROM policies)\nSELECT id, " + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}" for c in NUMERIC) + \
    ", premium_amount FROM policies, m"

PREMIUM_HISTOGRAM_SQL = """
WITH v AS (SELECT premium_amount AS x FROM policies WHERE premium_amount IS NOT NULL),
e AS (SELECT MIN(x) AS lo, MAX(x) AS hi, (MAX(x) - MIN(x)) / 50 AS w FROM v),
g AS (SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * w AS bin_low, lo + b * w AS bin_high, hi
      FROM e, range(1, 51) AS t(b))
SELECT bin, bin_low, bin_high,
       (SELECT COUNT(*) FROM v WHERE (x >= bin_low AND x < bin_high)
                                  OR (bin = 50 AND x = hi)
                                  OR (bin = 1 AND bin_low = bin_high)) AS n
FROM g"""

BASELINE_METRICS_SQL = """
WITH p AS (SELECT premium_amount AS y,
                  AVG(premium_amount) OVER (PARTITION BY policy_type) AS p
           FROM policies WHERE premium_amount IS NOT NULL)
SELECT COUNT(*) AS n, AVG(abs(y - p)) AS mae, AVG((y - p) ^ 2) AS mse,
       sqrt(AVG((y - p) ^ 2)) AS rmse,
       CASE WHEN var_pop(y) > 0 THEN 1 - SUM((y - p) ^ 2) / (var_pop(y) * COUNT(*)) END AS r2
FROM p"""

BASELINE_RMSLE_SQL = """
WITH p AS (SELECT premium_amount AS y,
                  AVG(premium_amount) OVER (PARTITION BY policy_type) AS p
           FROM policies WHERE premium_amount IS NOT NULL)
SELECT COUNT(*) AS n, sqrt(AVG((ln(1 + p) - ln(1 + y)) ^ 2)) AS rmsle FROM p"""

PREMIUM_HOLDOUT_SQL = """
WITH h AS (SELECT id, ('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 15))::BIGINT AS h
           FROM policies WHERE premium_amount IS NOT NULL),
r AS (SELECT id, row_number() OVER (ORDER BY h, id) - 1 AS pos, COUNT(*) OVER () AS n FROM h)
SELECT id, CASE WHEN pos < ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r"""

# Category columns of the one-hot job with the values this data holds among priced policies.
ONE_HOT_VALUES = {"policy_type": ["Basic", "Comprehensive", "Premium"],
                  "location": ["Rural", "Suburban", "Urban"],
                  "property_type": ["Apartment", "Condo", "House"],
                  "smoking_status": ["No", "Yes"]}

ONE_HOT_SQL = "SELECT id, " + ", ".join(
    f"CAST(coalesce({c} = '{v}', false) AS INTEGER) AS {c}_{v}"
    for c, vs in ONE_HOT_VALUES.items() for v in vs) + " FROM policies"

MODE_FILLED_SQL = "SELECT id, " + ", ".join(
    f"coalesce({c}, (SELECT {c} FROM policies WHERE premium_amount IS NOT NULL AND {c} IS NOT "
    f"NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1)) AS {c}" for c in CATEGORICAL) + \
    " FROM policies"
