"""Loan default jobs over ``loan_applications`` (current intake, some rows unlabelled) and
``credit_history`` (older source, no key, repeated rows).

The columns and constants below follow the loan preparation this library reproduces: the seven
numeric features, the four categorical ones, IQR widths of 6 for income and 3 for loan amount.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import safe_div
from ..operators import clean, encode, profile, schema, split
from ..session import data_tag, fresh_path, output_path, stored
from ..sources.stores import exists
from ..sources.tables import SCHEMAS, read_table, table_path

NUMERIC = ["person_age", "person_income", "person_emp_length", "loan_amnt", "loan_int_rate",
           "loan_percent_income", "cb_person_cred_hist_length"]
CATEGORICAL = ["person_home_ownership", "loan_intent", "loan_grade", "cb_person_default_on_file"]
# IQR fence widths per column; every other column uses 1.5.
IQR_WIDTHS = {"person_income": 6.0, "loan_amnt": 3.0}
LABEL = "loan_status"
SEED = 42


def _apps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loan_applications")


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return _apps(spark, root).where(F.col(LABEL).isNotNull())


def ingest_loan_sources(spark: SparkSession, root: str) -> DataFrame:
    """Both loan sources appended by column name with a ``source`` tag and written once.

    Reads are schema-checked: a stored column whose type differs from the declaration fails the
    job rather than becoming NULL.
    """
    cur = read_table(spark, root, "loan_applications")
    old = read_table(spark, root, "credit_history")
    unified = schema.union_tagged([("current", cur), ("history", old)])
    cols = ["source", "id", *[f.name for f in SCHEMAS["credit_history"].fields]]
    unified = unified.select(*cols)
    path = fresh_path(spark, "loans", "applications")
    unified.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def schema_diff(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the current and older sources compared by name and type, target ignored."""
    left = spark.read.parquet(table_path(root, "loan_applications")).schema
    right = spark.read.parquet(table_path(root, "credit_history")).schema
    return schema.schema_diff(spark, left, right, ignore=(LABEL,))


def align_columns(spark: SparkSession, root: str) -> DataFrame:
    """The older source with exactly the current source's columns and order (absent as 0)."""
    target = spark.read.parquet(table_path(root, "loan_applications")).schema
    return schema.align_to(read_table(spark, root, "credit_history"), target)


def downcast(spark: SparkSession, root: str) -> DataFrame:
    """Which loan columns fit 32-bit types; the narrowed table is written as a side output."""
    df = _apps(spark, root)
    plan = schema.narrowing_plan(df)
    schema.apply_narrowing(df, plan).write.mode("overwrite").parquet(
        fresh_path(spark, "loans", "narrowed"))
    return spark.createDataFrame(
        [(c, a, b, a != b) for c, a, b in plan],
        "column string, from_type string, to_type string, narrowed boolean")


def repeated_rows_profile(spark: SparkSession, root: str) -> DataFrame:
    """Copies of each distinct older-source row (NULL equal to NULL)."""
    return profile.repeated_rows(read_table(spark, root, "credit_history"))


def encode_binary(spark: SparkSession, root: str) -> DataFrame:
    df = _apps(spark, root)
    return df.select("id", encode.binary_flag(F.col("cb_person_default_on_file"))
                     .alias("default_on_file"))


def encode_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Grade codes fitted on labelled rows; applications with codes are the side output."""
    apps = _apps(spark, root)
    model, values = encode.fit_ordinal(apps.where(F.col(LABEL).isNotNull()), "loan_grade")
    model.transform(apps).write.mode("overwrite").parquet(
        fresh_path(spark, "loans", "grade_coded"))
    return spark.createDataFrame([(v, i) for i, v in enumerate(values)],
                                 "loan_grade string, code int")


def fit_column_encoder(train: DataFrame):
    """Grade ordinal, other categories one-hot (code-point order), numbers as double."""
    ordinal, _ = encode.fit_ordinal(train, "loan_grade", out="grade_code", drop=True)
    onehot = encode.fit_one_hot(
        train, ["person_home_ownership", "loan_intent", "cb_person_default_on_file"],
        prefixes={"person_home_ownership": "home_", "loan_intent": "intent_",
                  "cb_person_default_on_file": "default_"})
    from ..operators.fitted import FittedTransform
    ops = ordinal.ops() + onehot.ops()
    ops.append({"op": "cast", "cols": {c: "double" for c in NUMERIC}})
    dummy_cols = [f"{op['prefix']}{v}" for op in onehot.ops() for v in op["values"]]
    ops.append({"op": "select", "cols": ["id", "grade_code", *dummy_cols, *NUMERIC, LABEL]})
    return FittedTransform.of(ops)


def encode_columns(spark: SparkSession, root: str) -> DataFrame:
    """Encode every application with encoders fitted on labelled rows; encoders are saved."""
    apps = _apps(spark, root)
    model = fit_column_encoder(apps.where(F.col(LABEL).isNotNull()))
    model.write().overwrite().save(fresh_path(spark, "loans", "column_encoder"))
    return model.transform(apps)


def derived(df: DataFrame) -> dict:
    return {"income_to_loan_ratio": safe_div(F.col("person_income"), F.col("loan_amnt")),
            "age_emp_length": (F.col("person_age") * F.col("person_emp_length")).cast("double")}


def derive_features(spark: SparkSession, root: str) -> DataFrame:
    df = _apps(spark, root)
    return df.select("id", *[v.alias(k) for k, v in derived(df).items()])


def _iqr(spark, root, upper_anchor="q3"):
    widths = IQR_WIDTHS if upper_anchor == "q3" else {}
    kept, fences = clean.sequential_iqr(_labelled(spark, root), NUMERIC, widths,
                                        upper_anchor=upper_anchor)
    return kept, fences


def iqr_filter(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows inside sequential IQR fences; the fences are stored for other tables."""
    kept, fences = _iqr(spark, root)
    spark.createDataFrame(fences, "column string, q1 double, q3 double, low double, "
                                  "high double, width double") \
        .write.mode("overwrite").parquet(fresh_path(spark, "loans", "iqr_fences"))
    return kept.select("id", LABEL)


def iqr_filter_q1(spark: SparkSession, root: str) -> DataFrame:
    """Variant with the upper fence at Q1 + 1.5 IQR for every column."""
    kept, _ = _iqr(spark, root, upper_anchor="q1")
    return kept.select("id", LABEL)


def describe_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe(_apps(spark, root), NUMERIC)


def describe_diff(spark: SparkSession, root: str) -> DataFrame:
    """How the sequential IQR filter changed each feature's summary."""
    original = _labelled(spark, root)
    kept, _ = _iqr(spark, root)
    return profile.describe_diff(original, kept, NUMERIC)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.box_stats(_apps(spark, root), NUMERIC)


def approx_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and fences over both labelled sources, for screening at scale."""
    both = schema.union_tagged([("current", _apps(spark, root).drop("id")),
                                ("history", read_table(spark, root, "credit_history"))])
    return profile.approx_fences(both.where(F.col(LABEL).isNotNull()), NUMERIC, IQR_WIDTHS)


def pair_target_sums(spark: SparkSession, root: str) -> DataFrame:
    sums = profile.pair_aggregate(_labelled(spark, root), CATEGORICAL, LABEL)
    return sums.select("col_a", "col_b", "value_a", "value_b", "n_rows", "label_sum")


def _feature_name(a, va, b, vb) -> F.Column:
    return F.concat(a, F.lit("_"), va, F.lit("__"), b, F.lit("_"), vb)


def cross_by_target(spark: SparkSession, root: str, min_sum: int = 5) -> DataFrame:
    """Value pairs with at least ``min_sum`` defaults among IQR-kept rows; indicators are added
    to the training table as a side output."""
    kept, _ = _iqr(spark, root)
    sums = profile.pair_aggregate(kept, CATEGORICAL, LABEL).where(F.col("label_sum") >= min_sum)
    chosen = sums.select(_feature_name(F.col("col_a"), F.col("value_a"), F.col("col_b"),
                                       F.col("value_b")).alias("feature"),
                         "col_a", "value_a", "col_b", "value_b", "label_sum")
    picks = chosen.collect()
    indicators = [((F.col(r["col_a"]) == r["value_a"]) & (F.col(r["col_b"]) == r["value_b"]))
                  .cast("int").alias(r["feature"]) for r in picks]
    kept.select("*", *[F.coalesce(i, F.lit(0)) for i in indicators]) \
        .write.mode("overwrite").parquet(fresh_path(spark, "loans", "crossed_training"))
    return chosen


def cross_by_count(spark: SparkSession, root: str) -> DataFrame:
    """Every observed value pair except the rarest of each column pair (ties: largest values)."""
    from pyspark.sql import Window
    counts = profile.pair_aggregate(_labelled(spark, root), CATEGORICAL)
    w = Window.partitionBy("col_a", "col_b").orderBy(
        F.col("n_rows").asc(), F.col("value_a").desc(), F.col("value_b").desc())
    ranked = counts.withColumn("__r", F.row_number().over(w)).where(F.col("__r") > 1)
    return ranked.select(_feature_name(F.col("col_a"), F.col("value_a"), F.col("col_b"),
                                       F.col("value_b")).alias("feature"),
                         "col_a", "value_a", "col_b", "value_b", "n_rows")


def kfold_stratified(spark: SparkSession, root: str) -> DataFrame:
    df = _labelled(spark, root).select("id", LABEL)
    return split.stratified_kfold(df, "id", LABEL, 5, SEED).select("id", LABEL, "fold")


def split_repeated(spark: SparkSession, root: str, repeats: int = 5) -> DataFrame:
    df = _labelled(spark, root).select("id", LABEL)
    rep = df.select(F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat"), "*")
    out = split.stratified_split(rep, "id", LABEL, 0.2, SEED, groups=["repeat"])
    return out.select(F.col("repeat").cast("int"), "id", "split")


def split_ordered(spark: SparkSession, root: str) -> DataFrame:
    df = _labelled(spark, root).select("id")
    return split.ordered_split(df, "id", 0.8).select("id", "split")


# ------------------------------------------------------------------------- learned jobs

def _both_labelled(spark: SparkSession, root: str) -> DataFrame:
    cur = _apps(spark, root)
    old = read_table(spark, root, "credit_history")
    return schema.union_tagged([("current", cur), ("history", old)]).where(
        F.col(LABEL).isNotNull())


def impute_iterative(spark: SparkSession, root: str, max_rounds: int = 1500) -> DataFrame:
    """Round-robin ridge imputation (alpha 1, intercept) of numeric gaps over both labelled
    sources; the per-round coefficients are saved so new rows can be imputed alike."""
    from ..operators.impute import chained_impute, ridge_solver
    df = _both_labelled(spark, root).select("source", "id", *NUMERIC, LABEL)
    preds = {c: [o for o in NUMERIC if o != c] for c in NUMERIC}
    out, model, _ = chained_impute(df, NUMERIC, preds, ridge_solver(1.0), max_rounds, tol=0.1)
    model.write().overwrite().save(fresh_path(spark, "loans", "iterative_imputer"))
    return out.select("source", "id", *NUMERIC, LABEL)


GRADES = ["A", "B", "C", "D", "E", "F", "G"]
HOME = ["RENT", "MORTGAGE", "OWN", "OTHER"]
INTENT = ["EDUCATION", "MEDICAL", "PERSONAL", "VENTURE", "DEBTCONSOLIDATION", "HOMEIMPROVEMENT"]
TEST_PREP_COLUMNS = ["id", *NUMERIC, "income_to_loan_ratio", "age_emp_length",
                     "default_on_file", "grade_code", *[f"home_{v}" for v in HOME],
                     *[f"intent_{v}" for v in INTENT]]


def fit_test_prep(train: DataFrame):
    """Means of emp_length and int_rate, derived features, flag and grade codes, and fixed-order
    indicators of the home and intent values seen in ``train``."""
    from ..operators.fitted import FittedTransform
    row = train.agg(F.avg("person_emp_length"), F.avg("loan_int_rate")).first()
    seen = encode.category_values(train, ["person_home_ownership", "loan_intent"])
    grade_map = ", ".join(f"'{g}', {i}" for i, g in enumerate(GRADES))
    exprs = {
        "income_to_loan_ratio": "try_divide(CAST(person_income AS DOUBLE), loan_amnt)",
        "age_emp_length": "CAST(person_age * person_emp_length AS DOUBLE)",
        "default_on_file": "CASE cb_person_default_on_file WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END",
        "grade_code": f"CAST(try_element_at(map({grade_map}), loan_grade) AS INT)"}
    for v in HOME:
        hit = f"person_home_ownership = '{v}'" if v in seen["person_home_ownership"] else "false"
        exprs[f"home_{v}"] = f"CAST(coalesce({hit}, false) AS INT)"
    for v in INTENT:
        hit = f"loan_intent = '{v}'" if v in seen["loan_intent"] else "false"
        exprs[f"intent_{v}"] = f"CAST(coalesce({hit}, false) AS INT)"
    return FittedTransform.of([
        {"op": "cast", "cols": {c: "double" for c in NUMERIC}},
        {"op": "fill", "values": {"person_emp_length": row[0], "loan_int_rate": row[1]}},
        {"op": "expr", "cols": exprs},
        {"op": "select", "cols": TEST_PREP_COLUMNS, "optional": [LABEL, "__lab"]}])


def credit_test_prep(spark: SparkSession, root: str) -> DataFrame:
    """Preparation fitted on labelled rows, saved, and applied to the unlabelled rows."""
    apps = _apps(spark, root)
    prep = fit_test_prep(apps.where(F.col(LABEL).isNotNull()))
    prep.write().overwrite().save(fresh_path(spark, "loans", "test_prep"))
    out = prep.transform(apps.where(F.col(LABEL).isNull()))
    out.write.mode("overwrite").parquet(fresh_path(spark, "loans", "prepared_unlabelled"))
    return out


def logistic_regression(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    """L2 logistic regression (C = 1) of default on income share and grade code."""
    from ..operators.models import coefficient_table, logistic_newton
    train = _labelled(spark, root)
    ordinal, _ = encode.fit_ordinal(train, "loan_grade", out="grade_code")
    df = ordinal.transform(train)
    feats = ["loan_percent_income", "grade_code"]
    b, w = logistic_newton(df, feats, LABEL, l2=1.0 / c)
    return coefficient_table(spark, feats, b, w)


MODEL_FEATURES_EXTRA = ["income_to_loan_ratio", "age_emp_length"]


def model_frame(spark: SparkSession, root: str):
    """Labelled rows encoded column by column (fitted on them) plus the derived features, and
    the feature names."""
    apps = _apps(spark, root)
    lab = apps.where(F.col(LABEL).isNotNull())
    enc = fit_column_encoder(lab)
    coded = enc.transform(lab).join(
        lab.select("id", *[v.alias(k) for k, v in derived(lab).items()]), "id")
    feats = [c for c in coded.columns if c not in ("id", LABEL)]
    return coded, feats


def _repeat0(spark, root, coded):
    parts = split_repeated(spark, root).where(F.col("repeat") == 0).select("id", "split")
    data = coded.join(parts, "id").cache()
    return data.where(F.col("split") == "train"), data.where(F.col("split") == "test")


def boosted_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees (250 rounds, depth 5, rate 0.1) scored on repeat 0's stratified holdout."""
    from ..operators import models
    from ..operators.clean import fit_mean_imputer
    coded, feats = model_frame(spark, root)
    train, test = _repeat0(spark, root, coded)
    imputer = fit_mean_imputer(train, feats)
    model = models.fit_classifier(train, feats, LABEL, models.boosted(LABEL, 250, 5, 0.1),
                                  prep=[imputer])
    return models.scored(model, test, "id", LABEL)


def mlp_classifier(spark: SparkSession, root: str, start: int = 100) -> DataFrame:
    """Dense network with hidden widths halving from ``start`` down to 25; gaps filled with
    train means, features standardised on train."""
    from ..operators import models
    from ..operators.clean import fit_mean_imputer
    coded, feats = model_frame(spark, root)
    train, test = _repeat0(spark, root, coded)
    imputer = fit_mean_imputer(train, feats)
    scaler = encode.fit_standard(imputer.transform(train), feats)
    est = models.perceptron(LABEL, start=start, floor=25)
    model = models.fit_classifier(train, feats, LABEL, est, prep=[imputer, scaler])
    return models.scored(model, test, "id", LABEL)


def _candidates(n_features: int):
    from pyspark.ml.classification import LogisticRegression as MLLogistic
    from ..operators import models
    return {"logistic_regression": MLLogistic(labelCol=LABEL, featuresCol="features",
                                              regParam=1e-3, maxIter=200),
            "random_forest": models.forest(LABEL, trees=100, depth=8, impurity="gini"),
            "boosted_trees": models.boosted(LABEL, rounds=30, depth=4, step=0.2)}


def _scoring_prep(train: DataFrame):
    """Fitted preparation for scoring: test-prep features, mean-filled and standardised."""
    from ..operators.clean import fit_mean_imputer
    prep = fit_test_prep(train)
    x = prep.transform(train)
    feats = [c for c in TEST_PREP_COLUMNS if c != "id"]
    imputer = fit_mean_imputer(x, feats)
    scaler = encode.fit_standard(imputer.transform(x), feats)
    return [prep, imputer, scaler], feats


def _fit_scoring(train: DataFrame, estimator):
    from ..operators import models
    stages, feats = _scoring_prep(train)
    keep = train.select("id", *[c for c in train.columns if c != "id"])
    return models.fit_classifier(keep, feats, LABEL, estimator, prep=stages)


def _score_with_label(model, df: DataFrame) -> DataFrame:
    from ..operators import models
    out = model.transform(df.withColumn("__lab", F.col(LABEL)))
    return out.select("id", F.col("__lab").alias(LABEL), models.positive_probability()
                      .alias("probability"))


def _held_out_aucs(train: DataFrame, test: DataFrame) -> dict[str, float | None]:
    """ROC AUC on ``test`` of every candidate fitted on ``train``; all share one preparation, fitted on ``train``."""
    from pyspark.ml import PipelineModel
    from ..operators import metrics, models
    stages, feats = _scoring_prep(train)
    prep = PipelineModel([*stages, models.assembler(feats)])
    known = models.in_large_parts(prep.transform(train).select(F.col(LABEL).cast("double").alias(LABEL), "features")).cache()
    scores = prep.transform(models.in_large_parts(test).withColumn("__lab", F.col(LABEL))).select("__lab", "features")
    for name, estimator in _candidates(len(feats)).items():
        kept = [c for c in scores.columns if c != "features"]
        scores = estimator.fit(known).transform(scores).select(
            *kept, "features", models.positive_probability().alias(name))
    known.unpersist()
    return metrics.roc_aucs(scores, "__lab", list(_candidates(len(feats))))


def credit_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Compare classifiers by stratified 5-fold CV ROC AUC (and an 80/20 holdout), refit the
    winner on all labelled rows, save it and export each unlabelled row's default probability."""
    from concurrent.futures import ThreadPoolExecutor
    apps = _apps(spark, root)
    lab = apps.where(F.col(LABEL).isNotNull())
    folds = split.stratified_kfold(lab, "id", LABEL, 5, SEED).cache()
    hold = split.stratified_split(lab, "id", LABEL, 0.2, f"{SEED}:holdout").cache()
    parts = [(folds.where(F.col("fold") != f).drop("fold"), folds.where(F.col("fold") == f)) for f in range(5)]
    parts.append((hold.where(F.col("split") == "train").drop("split"), hold.where(F.col("split") == "test")))
    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        *cv, test = pool.map(lambda part: _held_out_aucs(*part), parts)
    rows = [(name, float(sum(aucs[name] for aucs in cv) / len(cv)), test[name]) for name in _candidates(0)]
    board = spark.createDataFrame(rows, "model string, cv_auc double, test_auc double")
    base = output_path(spark, "loans", "scoring", data_tag(spark, root))
    board.write.mode("overwrite").parquet(f"{base}/leaderboard")
    best = max(rows, key=lambda r: (r[1], r[0]))[0]
    model = _fit_scoring(lab, _candidates(0)[best])
    model.write().overwrite().save(f"{base}/model")
    out = stored(_score_with_label(model, apps.where(F.col(LABEL).isNull())).select(
        "id", F.col("probability").alias(LABEL)), "scored_applications")
    out.write.mode("overwrite").option("header", True).csv(f"{base}/export")
    return out


def load_scoring_model(spark: SparkSession, root: str):
    """The saved scoring model. :func:`credit_scoring` trains it if none was ever saved; a saved model that
    can't be loaded raises an error."""
    from pyspark.ml import PipelineModel
    path = output_path(spark, "loans", "scoring", data_tag(spark, root), "model")
    if not exists(spark, path):
        credit_scoring(spark, root)
    return PipelineModel.load(path)


def batch_score(spark: SparkSession, root: str) -> DataFrame:
    """Score every application with the saved scoring model (loaded, never refitted)."""
    model = load_scoring_model(spark, root)
    return stored(_score_with_label(model, _apps(spark, root)).select(
        "id", "probability", (F.col("probability") >= 0.5).cast("int").alias("label")), "loans/scored")


def credit_prep(spark: SparkSession, root: str) -> DataFrame:
    """Both labelled sources to a balanced training table: iterative imputation, derived
    features, sequential IQR filter, chosen category-pair indicators, flag/ordinal/one-hot
    encoding, ADASYN rebalancing and 32-bit narrowing; written as Parquet and CSV."""
    from ..operators import resample
    from ..operators.impute import chained_impute, ridge_solver
    from ..session import cut_lineage
    df = _both_labelled(spark, root)
    # Older rows have no key: number every row once and pin the numbering with a checkpoint.
    df = cut_lineage(df.withColumn("row_key", F.monotonically_increasing_id()))
    preds = {c: [o for o in NUMERIC if o != c] for c in NUMERIC}
    imputed, _, _ = chained_impute(df, NUMERIC, preds, ridge_solver(1.0), 1500, tol=0.1)
    feats = imputed.select("*", *[v.alias(k) for k, v in derived(imputed).items()])
    kept, fences = clean.sequential_iqr(feats, NUMERIC, IQR_WIDTHS)
    kept = cut_lineage(kept)
    pairs = profile.pair_aggregate(kept, CATEGORICAL, LABEL).where(
        F.col("label_sum") >= 5).collect()
    crosses = [F.coalesce(((F.col(r["col_a"]) == r["value_a"]) &
                           (F.col(r["col_b"]) == r["value_b"])).cast("int"), F.lit(0))
               .alias(f"{r['col_a']}_{r['value_a']}__{r['col_b']}_{r['value_b']}")
               for r in pairs]
    ordinal, _ = encode.fit_ordinal(kept, "loan_grade", out="grade_code", drop=True)
    onehot = encode.fit_one_hot(kept, ["person_home_ownership", "loan_intent"],
                                prefixes={"person_home_ownership": "home_",
                                          "loan_intent": "intent_"})
    coded = onehot.transform(ordinal.transform(kept.select(
        "*", encode.binary_flag(F.col("cb_person_default_on_file")).alias("default_on_file"),
        *crosses).drop("cb_person_default_on_file")))
    features = [c for c in coded.columns if c not in ("source", "id", "row_key", LABEL)]
    filled = stored(coded.fillna(0, subset=features), "coded_loans")
    balanced = stored(resample.adasyn(filled, "row_key", features, LABEL, k=5, seed=SEED), "balanced_loans")
    plan = schema.narrowing_plan(balanced.drop("id", "parent_id", "neighbor_id", "u"))
    out = schema.apply_narrowing(balanced, plan)
    base = fresh_path(spark, "loans", "training")
    out.write.mode("overwrite").parquet(f"{base}/parquet")
    out.drop("id").write.mode("overwrite").option("header", True).csv(f"{base}/csv")
    return spark.read.parquet(f"{base}/parquet")


def svm_smote(spark: SparkSession, root: str) -> DataFrame:
    """Labelled loans (numeric features mean-filled, standardised) with minority rows added at
    support vectors of a linear SVM: interpolated from borderline seeds, extrapolated from safe
    ones."""
    from ..operators import resample
    from ..operators.clean import fit_mean_imputer
    lab = _labelled(spark, root)
    filled = fit_mean_imputer(lab, NUMERIC).transform(lab).select("id", *NUMERIC, LABEL)
    return resample.svm_smote(filled, "id", NUMERIC, LABEL, k=10, m=10, seed=SEED)


def credit_ann_search(spark: SparkSession, root: str, n_settings: int = 6) -> DataFrame:
    """Multi-objective search over dense network shapes (validation log loss down, accuracy up),
    every trial logged; the Pareto-best trials are flagged and the one with the lowest loss is
    refit on all training rows and saved."""
    import random
    from ..operators import metrics, models
    from ..operators.clean import fit_mean_imputer
    from ..sources.stores import TrialLog
    from .trials import pareto_trials
    coded, feats = model_frame(spark, root)
    train, valid = _repeat0(spark, root, coded)
    imputer = fit_mean_imputer(train, feats)
    scaler = encode.fit_standard(imputer.transform(train), feats)
    rng = random.Random(SEED)
    base = output_path(spark, "loans", "ann_search", data_tag(spark, root))
    log = TrialLog(spark, f"{base}/trials",
                   "number int, start_width int, floor int, max_iter int, step double, "
                   "loss double, accuracy double")
    done = {r["number"] for r in log.read().select("number").collect()}
    settings = [{"number": i, "start_width": rng.choice([32, 64, 128]),
                 "floor": rng.choice([8, 16, 25]), "max_iter": rng.choice([30, 60, 100]),
                 "step": math.exp(rng.uniform(math.log(0.01), math.log(0.1)))}
                for i in range(n_settings)]
    def run(s):
        est = models.perceptron(LABEL, start=s["start_width"], floor=s["floor"], max_iter=s["max_iter"],
                                first_step=s["step"])
        m = models.fit_classifier(train, feats, LABEL, est, prep=[imputer, scaler])
        sc = models.scored(m, valid, "id", LABEL)
        _, loss = metrics.log_loss(sc, LABEL, "probability")
        acc = metrics.rates(metrics.confusion(sc, LABEL, "prediction"))["accuracy"]
        log.append([(s["number"], s["start_width"], s["floor"], s["max_iter"], s["step"],
                     loss, acc)])
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(run, [s for s in settings if s["number"] not in done]))
    trials_df = log.read()
    as_trials = trials_df.select(
        F.lit("credit_ann").alias("study_name"), "number", F.lit("COMPLETE").alias("state"),
        F.lit(None).cast("double").alias("value"), F.array("loss", "accuracy").alias("values"),
        F.array(F.lit("loss"), F.lit("accuracy")).alias("objectives"),
        F.array(F.lit("minimize"), F.lit("maximize")).alias("directions"))
    front = pareto_trials(as_trials).select("number", F.lit(True).alias("pareto"))
    out = trials_df.join(front, "number", "left").select(
        "*", F.coalesce("pareto", F.lit(False)).alias("on_front")).drop("pareto")
    pick = out.where("on_front").orderBy("loss", "number").first()
    est = models.perceptron(LABEL, start=pick["start_width"], floor=pick["floor"], max_iter=pick["max_iter"],
                            first_step=pick["step"])
    all_rows = train.unionByName(valid)
    models.fit_classifier(all_rows, feats, LABEL, est, prep=[imputer, scaler]).write() \
        .overwrite().save(f"{base}/model")
    return out.orderBy("number")


# ------------------------------------------------------- SQL checks (run by the tests in DuckDB)

def _sequential_iqr_sql(widths: dict, anchor: str) -> str:
    steps = ["s0 AS (SELECT * FROM loan_applications WHERE loan_status IS NOT NULL)"]
    for i, c in enumerate(NUMERIC, start=1):
        b = widths.get(c, 1.5)
        hi = "q1" if anchor == "q1" else "q3"
        steps.append(f"f{i} AS (SELECT quantile_cont({c}, 0.25) AS q1, "
                     f"quantile_cont({c}, 0.75) AS q3 FROM s{i - 1})")
        steps.append(f"s{i} AS (SELECT s{i - 1}.* FROM s{i - 1}, f{i} WHERE {c} >= q1 - {b} * "
                     f"(q3 - q1) AND {c} <= {hi} + {b} * (q3 - q1))")
    return "WITH " + ",\n".join(steps) + f"\nSELECT id, loan_status FROM s{len(NUMERIC)}"


OUTLIER_FILTER_SQL = _sequential_iqr_sql(IQR_WIDTHS, "q3")
OUTLIER_FILTER_Q1_SQL = _sequential_iqr_sql({}, "q1")

DEFAULT_FLAG_SQL = """
SELECT id, CAST(CASE cb_person_default_on_file WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS INTEGER)
       AS default_on_file
FROM loan_applications"""

DERIVED_FEATURES_SQL = """
SELECT id, CAST(person_income AS DOUBLE) / NULLIF(loan_amnt, 0) AS income_to_loan_ratio,
       CAST(person_age * person_emp_length AS DOUBLE) AS age_emp_length
FROM loan_applications"""


def _pairs_sql(value: str) -> str:
    parts = []
    for i, a in enumerate(CATEGORICAL):
        for b in CATEGORICAL[i + 1:]:
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {a} AS value_a, {b} AS value_b,"
                         f" {value} FROM loan_applications WHERE loan_status IS NOT NULL AND "
                         f"{a} IS NOT NULL AND {b} IS NOT NULL")
    return "\nUNION ALL\n".join(parts)


PAIR_TARGET_SUMS_SQL = f"""
SELECT col_a, col_b, value_a, value_b, COUNT(*) AS n_rows, CAST(SUM(y) AS BIGINT) AS label_sum
FROM ({_pairs_sql('loan_status AS y')}) GROUP BY ALL"""

RAREST_PAIR_DROPPED_SQL = f"""
WITH c AS (SELECT col_a, col_b, value_a, value_b, COUNT(*) AS n_rows
           FROM ({_pairs_sql('1 AS one')}) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY col_a, col_b
                                   ORDER BY n_rows, value_a DESC, value_b DESC) AS rn FROM c)
SELECT col_a || '_' || value_a || '__' || col_b || '_' || value_b AS feature,
       col_a, value_a, col_b, value_b, n_rows
FROM r WHERE rn > 1"""

REPEATED_ROWS_SQL = """
SELECT *, COUNT(*) AS copies FROM credit_history GROUP BY ALL"""

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, COUNT({c}) AS count, AVG({c}) AS mean, "
    f"CASE WHEN COUNT({c}) >= 2 THEN STDDEV_SAMP({c}) END AS std, "
    f"CAST(MIN({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, "
    f"quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"CAST(MAX({c}) AS DOUBLE) AS max FROM loan_applications" for c in NUMERIC)

ORDERED_HOLDOUT_SQL = """
WITH l AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos, COUNT(*) OVER () AS n
           FROM loan_applications WHERE loan_status IS NOT NULL)
SELECT id, CASE WHEN pos < floor(0.8 * n) THEN 'train' ELSE 'validation' END AS split FROM l"""

GRADE_CODES_SQL = """
SELECT loan_grade, CAST(row_number() OVER (ORDER BY loan_grade) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT loan_grade FROM loan_applications
      WHERE loan_status IS NOT NULL AND loan_grade IS NOT NULL)"""

BOX_FIGURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", q1, med AS median, q3, q3 - q1 AS iqr, "
    f"(SELECT CAST(MIN({c}) AS DOUBLE) FROM loan_applications WHERE {c} >= q1 - 1.5 * (q3 - q1))"
    f" AS lower_whisker, "
    f"(SELECT CAST(MAX({c}) AS DOUBLE) FROM loan_applications WHERE {c} <= q3 + 1.5 * (q3 - q1))"
    f" AS upper_whisker, "
    f"(SELECT COUNT(*) FROM loan_applications WHERE {c} < q1 - 1.5 * (q3 - q1)) AS n_low, "
    f"(SELECT COUNT(*) FROM loan_applications WHERE {c} > q3 + 1.5 * (q3 - q1)) AS n_high "
    f"FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med, "
    f"quantile_cont({c}, 0.75) AS q3 FROM loan_applications)" for c in NUMERIC)
