"""Depression screening jobs over ``survey_responses`` (already numeric, label ``depression``).

Features are every column except ``id`` and the label. Correlation screening, polynomial
expansion, scaling and oversampling are fitted on the training part only; test rows are never
synthetic.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.linalg import components_for, moments, principal_axes
from ..operators import encode, metrics, models, profile, resample, select, split
from ..operators.clean import fit_mean_imputer
from ..operators.neighbors import knn
from ..session import stored
from ..sources.tables import SCHEMAS, read_table

LABEL = "depression"
FEATURES = [f.name for f in SCHEMAS["survey_responses"].fields if f.name not in ("id", LABEL)]
SEED = 42
CORR_THRESHOLD = 0.08


def _survey(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "survey_responses")


def _complete(df: DataFrame) -> DataFrame:
    return df.dropna(subset=FEATURES)


def corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    cols = [c for c in _survey(spark, root).columns if c != "id"]
    return select.corr_long(spark, _survey(spark, root), cols)


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    return select.target_corr(spark, _survey(spark, root), FEATURES, LABEL)


def select_by_correlation(spark: SparkSession, root: str,
                          threshold: float = CORR_THRESHOLD) -> DataFrame:
    tc = select.target_corr(spark, _survey(spark, root), FEATURES, LABEL)
    return tc.where(F.abs("corr") >= threshold).select("feature", "corr")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Label shares of the loan intake and the survey (NULL labels are their own value)."""
    loans = read_table(spark, root, "loan_applications")
    return profile.value_counts(loans, "loan_status", "loan_applications").unionByName(
        profile.value_counts(_survey(spark, root), LABEL, "survey_responses"))


def scale_standard(spark: SparkSession, root: str) -> DataFrame:
    df = _survey(spark, root)
    model = encode.fit_standard(df, FEATURES)
    return model.transform(df).select("id", *FEATURES, LABEL)


def polynomial_features(spark: SparkSession, root: str) -> DataFrame:
    cols = ["academic_pressure", "work_pressure", "financial_stress"]
    return encode.polynomial(_survey(spark, root), cols, 2, keep=["id"])


def interaction_features(spark: SparkSession, root: str) -> DataFrame:
    cols = ["age", "cgpa", "work_study_hours", "financial_stress"]
    return encode.polynomial(_survey(spark, root), cols, 3, interaction_only=True, keep=["id"])


def _pca(df: DataFrame, features: list[str]):
    """Standardised covariance eigen-decomposition from one moments pass (constants dropped)."""
    m = moments(df, features)
    cov = m.centred() / m.n
    sd = m.spread()
    keep = [i for i in range(len(features)) if sd[i] > 0]
    names = [features[i] for i in keep]
    corr = cov[np.ix_(keep, keep)] / np.outer(sd[keep], sd[keep])
    vals, vecs = principal_axes(corr)
    return names, m.mean()[keep], sd[keep], vals, vecs


def pca_project(spark: SparkSession, root: str, share: float = 0.95) -> DataFrame:
    df = _complete(_survey(spark, root))
    names, mu, sd, vals, vecs = _pca(df, FEATURES)
    k = components_for(vals, share)
    z = [(F.col(n).cast("double") - float(mu[i])) / float(sd[i]) for i, n in enumerate(names)]
    scores = []
    for j in range(k):
        s = F.lit(0.0)
        for i in range(len(names)):
            s = s + F.lit(float(vecs[i, j])) * z[i]
        scores.append(s)
    return df.select("id", F.posexplode(F.array(*scores)).alias("pos", "score")).select(
        "id", (F.col("pos") + 1).cast("int").alias("component"), "score")


def select_by_pca_loading(spark: SparkSession, root: str, share: float = 0.95) -> DataFrame:
    names, _, _, vals, vecs = _pca(_complete(_survey(spark, root)), FEATURES)
    k = components_for(vals, share)
    loads = sorted(((abs(float(vecs[i, 0])), n) for i, n in enumerate(names)),
                   key=lambda t: (-t[0], t[1]))[:k]
    return spark.createDataFrame([(n, v, i + 1) for i, (v, n) in enumerate(loads)],
                                 "feature string, loading_abs double, rank int")


def knn_join(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return knn(_complete(_survey(spark, root)), "id", FEATURES, k)


def approx_knn_join(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Approximate neighbours for large data: projection windows plus one refinement round."""
    from ..operators.neighbors import approx_knn
    return approx_knn(_complete(_survey(spark, root)), "id", FEATURES, k)


def three_way(df: DataFrame) -> DataFrame:
    first = stored(split.stratified_split(df, "id", LABEL, 0.2, f"{SEED}:test",
                                          labels=("test", "rest")), "first_split")
    rest = first.where(F.col("split") == "rest").drop("split")
    second = split.stratified_split(rest, "id", LABEL, 0.2, f"{SEED}:validation",
                                    labels=("validation", "train"))
    return first.where(F.col("split") == "test").unionByName(second)


def split_three_way(spark: SparkSession, root: str) -> DataFrame:
    return three_way(_survey(spark, root).select("id", LABEL)).select("id", LABEL, "split")


def _train_part(spark: SparkSession, root: str) -> DataFrame:
    df = _survey(spark, root)
    parts = three_way(df.select("id", LABEL)).where(F.col("split") == "train").select("id")
    return _complete(df.join(parts, "id", "left_semi"))


def smote(spark: SparkSession, root: str) -> DataFrame:
    return resample.smote(_train_part(spark, root), "id", FEATURES, LABEL, k=10, seed=SEED)


def adasyn(spark: SparkSession, root: str) -> DataFrame:
    return resample.adasyn(_train_part(spark, root), "id", FEATURES, LABEL, k=5, seed=SEED)


def ridge_classifier(spark: SparkSession, root: str, l2: float = 1.0) -> DataFrame:
    df = _complete(_survey(spark, root))
    b, w = models.ridge_fit(df, FEATURES, 2 * F.col(LABEL).cast("double") - 1, l2)
    return models.coefficient_table(spark, FEATURES, b, w)


def forest_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Random forest of 250 entropy trees of depth 5; gaps filled with train means."""
    df = _survey(spark, root)
    parts = three_way(df.select("id", LABEL)).select("id", "split")
    data = df.join(parts, "id").cache()
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    imputer = fit_mean_imputer(train, FEATURES)
    model = models.fit_classifier(train, FEATURES, LABEL, models.forest(LABEL), prep=[imputer])
    return models.scored(model, test, "id", LABEL)


def survey_screening(spark: SparkSession, root: str) -> DataFrame:
    """Correlation screen, degree-2 expansion, scaling and ADASYN on train; test metrics."""
    df = _survey(spark, root)
    parts = three_way(df.select("id", LABEL)).select("id", "split")
    data = stored(df.join(parts, "id"), "split_survey")
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    imputer = fit_mean_imputer(train, FEATURES)
    train_f, test_f = imputer.transform(train), imputer.transform(test)
    ranked = select.ranked_features(spark, train_f, FEATURES, LABEL)
    chosen = [f for f, c in ranked if c is not None and abs(c) >= CORR_THRESHOLD]
    terms = encode.monomials(chosen, 2, interaction_only=False)
    names = [t[0] if len(t) == 1 else encode.term_name(t) for t in terms]

    def expand(d):
        return encode.polynomial(d, chosen, 2, keep=["id", LABEL])
    scaler = encode.fit_standard(expand(train_f), names)
    train_x = stored(scaler.transform(expand(train_f)), "screening_train")
    test_x = stored(scaler.transform(expand(test_f)), "screening_test")
    balanced = resample.adasyn(train_x, "id", names, LABEL, k=5, seed=SEED)
    balanced = stored(balanced.where(F.col("is_synthetic") | F.col("id").isNotNull()), "balanced_survey")
    results = []
    b, w = models.ridge_fit(balanced, names, 2 * F.col(LABEL).cast("double") - 1, 1.0)
    score = F.lit(b)
    for n, wi in zip(names, w):
        score = score + F.lit(float(wi)) * F.col(n)
    ridge_pred = test_x.select(LABEL, (score > 0).cast("int").alias("prediction"))
    results.append(("ridge_classifier", ridge_pred))
    candidates = [("random_forest", models.forest(LABEL)),
                  ("boosted_trees", models.boosted(LABEL, rounds=40, depth=4)),
                  ("dense_network", models.perceptron(LABEL, start=64, floor=16, max_iter=100))]

    def fit(item):
        name, est = item
        return name, models.scored(models.fit_classifier(balanced, names, LABEL, est), test_x,
                                   "id", LABEL)
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=3) as pool:
        results += list(pool.map(fit, candidates))
    rows = []
    for name, pred in results:
        r = metrics.rates(metrics.confusion(pred, LABEL, "prediction"))
        rows.append((name, r["accuracy"], r["precision"], r["recall"], r["f1"]))
    return spark.createDataFrame(rows, "model string, accuracy double, precision double, "
                                       "recall double, f1 double")


# ------------------------------------------------------- SQL checks (run by the tests in DuckDB)

LABEL_SHARES_SQL = """
SELECT 'loan_applications' AS dataset, loan_status AS label, COUNT(*) AS n,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM loan_applications GROUP BY loan_status
UNION ALL
SELECT 'survey_responses', depression, COUNT(*), COUNT(*) / SUM(COUNT(*)) OVER ()
FROM survey_responses GROUP BY depression"""

PRESSURE_MONOMIALS_SQL = """
SELECT id, CAST(academic_pressure AS DOUBLE) AS academic_pressure,
       CAST(work_pressure AS DOUBLE) AS work_pressure,
       CAST(financial_stress AS DOUBLE) AS financial_stress,
       academic_pressure * academic_pressure AS academic_pressure__sq,
       academic_pressure * work_pressure AS academic_pressure__work_pressure,
       academic_pressure * financial_stress AS academic_pressure__financial_stress,
       work_pressure * work_pressure AS work_pressure__sq,
       work_pressure * financial_stress AS work_pressure__financial_stress,
       financial_stress * financial_stress AS financial_stress__sq
FROM survey_responses"""
