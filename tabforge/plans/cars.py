"""Used-car pricing jobs over ``car_listings`` (free-text categories, priced rows and rows to
price). Category clean-up, count encodings and scalers are fitted on priced listings only.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.linalg import elastic_net, linear_predict, moments, ridge
from ..operators import clean, encode, metrics, profile, split
from ..operators.fitted import FittedTransform
from ..operators.models import support_vector_regression
from ..session import fresh_path, stored
from ..sources.tables import read_table

TEXT = ["brand", "model", "fuel_type", "engine", "transmission", "ext_col", "int_col",
        "accident", "clean_title"]
FILL = "none reported"
SEED = 42
NUMERIC = ["model_year", "milage"]
PREP_FEATURES = ["model_year", "milage", "brand_log_count", "model_log_count"]
SHARED_TEXT = [c for c in TEXT if c not in ("brand", "model")]
PRICING_FEATURES = [*PREP_FEATURES, *[f"{c}_share" for c in SHARED_TEXT]]


def _cars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "car_listings")


def _priced(df: DataFrame) -> DataFrame:
    return df.where(F.col("price").isNotNull())


def normalized(df: DataFrame) -> DataFrame:
    return df.withColumn("fuel_type", clean.normalize_category(F.col("fuel_type")))


def normalize_categories(spark: SparkSession, root: str) -> DataFrame:
    return normalized(_cars(spark, root)).select("id", "fuel_type")


_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"
_WHOLE = r"(?<![0-9])(?<![0-9]\.)([0-9]+)"
_SPACE = r"[\s\p{Z}]*"
_END = r"(?![\p{L}\p{N}])"


def _figure(text: str, pattern: str, kind: str) -> Column:
    """First group of the first match, ignoring case; NULL without a match or if it doesn't fit ``kind``."""
    found = F.regexp_extract(text, f"(?i){pattern}", 1)
    return F.nullif(found, F.lit("")).try_cast(kind)


def vehicle_specs(spark: SparkSession, root: str) -> DataFrame:
    """Power, displacement, cylinders, battery size and gears that a listing's texts state."""
    cylinders = F.coalesce(_figure("engine", _WHOLE + _SPACE + "Cylinder" + _END, "int"),
                           _figure("engine", r"(?<![\p{L}\p{N}])V([0-9]+)", "int"))
    return read_table(spark, root, "car_listings").select(
        "id", _figure("engine", _NUMBER + _SPACE + "HP" + _END, "double").alias("horsepower"),
        _figure("engine", _NUMBER + _SPACE + "L" + _END, "double").alias("litres"), cylinders.alias("cylinders"),
        _figure("engine", _NUMBER + _SPACE + "kWh" + _END, "double").alias("battery_kwh"),
        _figure("transmission", _WHOLE + _SPACE + "-Speed" + _END, "int").alias("gears"))


def filled(df: DataFrame) -> DataFrame:
    return clean.fill_text(normalized(df), TEXT, FILL)


def fill_constant(spark: SparkSession, root: str) -> DataFrame:
    return filled(_cars(spark, root)).select("id", *TEXT)


def distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.distinct_profile(_cars(spark, root), TEXT)


def low_cardinality_columns(spark: SparkSession, root: str) -> DataFrame:
    df = _cars(spark, root)
    return profile.low_cardinality(df, [c for c in df.columns if c != "id"])


def category_diff(spark: SparkSession, root: str) -> DataFrame:
    """Values seen only among priced rows or only among rows to be priced."""
    cols = ["brand", "model", "fuel_type", "transmission", "ext_col", "int_col", "accident",
            "clean_title"]
    df = _cars(spark, root)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                for c in cols]))
    cells = df.select(F.col("price").isNotNull().alias("priced"), pairs.alias("p")).select(
        "priced", "p.column", "p.value").where(F.col("value").isNotNull())
    sides = cells.groupBy("column", "value").agg(F.max(F.col("priced").cast("int")).alias("a"),
                                                 F.min(F.col("priced").cast("int")).alias("b"))
    return sides.where(F.col("a") == F.col("b")).select(
        "column", "value", F.when(F.col("a") == 1, "priced_only").otherwise("unpriced_only")
        .alias("side"))


def fit_frequency(train: DataFrame, columns: list[str], base: str) -> FittedTransform:
    """Share of training rows holding each value, per column, as stored lookup tables."""
    n = train.count()
    ops = []
    for c in columns:
        ops += encode.fit_count_lookup(train, c, c, f"{base}/{c}", "share", total=n).ops()
    return FittedTransform.of(ops)


def encode_frequency(spark: SparkSession, root: str) -> DataFrame:
    df = filled(_cars(spark, root))
    model = fit_frequency(_priced(df), TEXT, fresh_path(spark, "cars", "frequency"))
    return model.transform(df).select("id", *TEXT)


def fit_vehicle_prep(train_raw: DataFrame, base: str) -> FittedTransform:
    """Clean-up plus log-count encodings of brand and model fitted on ``train_raw``."""
    b = encode.fit_count_lookup(train_raw, "brand", "brand_log_count", f"{base}/brand", "log1p")
    m = encode.fit_count_lookup(train_raw, "model", "model_log_count", f"{base}/model", "log1p")
    ops = [{"op": "expr", "cols": {
        "fuel_type": "CASE WHEN lower(fuel_type) IS NULL OR lower(fuel_type) IN "
                     "('–', 'not supported') THEN 'other' ELSE lower(fuel_type) END",
        "accident": f"coalesce(accident, '{FILL}')",
        "clean_title": f"coalesce(clean_title, '{FILL}')"}}] + b.ops() + m.ops()
    return FittedTransform.of(ops)


def fit_pricing_prep(train_raw: DataFrame, base: str) -> FittedTransform:
    """:func:`fit_vehicle_prep` and, for each other text column, the share of training rows with
    the same value."""
    prep = fit_vehicle_prep(train_raw, f"{base}/counts")
    train = prep.transform(train_raw).cache()
    n = train.count()
    ops = prep.ops()
    for c in SHARED_TEXT:
        ops += encode.fit_count_lookup(train, c, f"{c}_share", f"{base}/{c}", "share", total=n).ops()
    train.unpersist()
    return FittedTransform.of(ops)


def vehicle_prep(spark: SparkSession, root: str) -> DataFrame:
    df = _cars(spark, root)
    prep = fit_vehicle_prep(_priced(df), fresh_path(spark, "cars", "log_counts"))
    return prep.transform(df).select("id", "brand", "model", "model_year", "milage",
                                     "fuel_type", "accident", "clean_title", "brand_log_count",
                                     "model_log_count", "price")


def kfold(spark: SparkSession, root: str) -> DataFrame:
    return split.kfold(_priced(_cars(spark, root)).select("id"), "id", 5, SEED)


def _standardised_moments(df: DataFrame):
    """Moments of standardised (model_year, milage) and price over priced rows."""
    st = df.agg(*[F.avg(c).alias(f"m_{c}") for c in NUMERIC],
                *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC]).first()
    z = [((F.col(c) - st[f"m_{c}"]) / st[f"s_{c}"]).alias(c) for c in NUMERIC]
    m = moments(df.select(*z, F.col("price").cast("double").alias("price")),
                [*NUMERIC, "price"])
    return m


def _coef(spark, b, w):
    return spark.createDataFrame([("intercept", float(b))] + [(c, float(x)) for c, x in
                                                              zip(NUMERIC, w)],
                                 "term string, coefficient double")


def linear_regression(spark: SparkSession, root: str) -> DataFrame:
    m = _standardised_moments(_priced(_cars(spark, root)))
    return _coef(spark, *ridge(m, NUMERIC, "price", 0.0))


def ridge_regression(spark: SparkSession, root: str, l2: float = 200.0) -> DataFrame:
    m = _standardised_moments(_priced(_cars(spark, root)))
    return _coef(spark, *ridge(m, NUMERIC, "price", l2))


def lasso_regression(spark: SparkSession, root: str, alpha: float = 200.0) -> DataFrame:
    m = _standardised_moments(_priced(_cars(spark, root)))
    return _coef(spark, *elastic_net(m, NUMERIC, "price", alpha, 1.0))


def elastic_net_regression(spark: SparkSession, root: str, alpha: float = 10.0,
                           l1_ratio: float = 0.15) -> DataFrame:
    m = _standardised_moments(_priced(_cars(spark, root)))
    return _coef(spark, *elastic_net(m, NUMERIC, "price", alpha, l1_ratio))


def cross_validate(spark: SparkSession, root: str, l2: float = 200.0) -> DataFrame:
    """Per fold: ridge fitted on the other folds (features standardised on them), RMSE and R2
    on both parts; plus a row of plain means. Per-fold statistics come from one grouped pass."""
    df = split.kfold(_priced(_cars(spark, root)), "id", 5, SEED).cache()
    rows = []
    for f in range(5):
        tr = df.where(F.col("fold") != f)
        va = df.where(F.col("fold") == f)
        st = tr.agg(*[F.avg(c).alias(f"m_{c}") for c in NUMERIC],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC]).first()

        def z(d):
            return d.select(*[((F.col(c) - st[f"m_{c}"]) / st[f"s_{c}"]).alias(c)
                              for c in NUMERIC], F.col("price").cast("double").alias("price"))
        b, w = ridge(moments(z(tr), [*NUMERIC, "price"]), NUMERIC, "price", l2)
        pred = linear_predict(NUMERIC, w, b)
        t = metrics.regression_stats(z(tr).select("price", pred.alias("p")), "price", "p")
        v = metrics.regression_stats(z(va).select("price", pred.alias("p")), "price", "p")
        rows.append((f, t["rmse"], v["rmse"], t["r2"], v["r2"]))
    means = tuple(float(np.mean([r[i] for r in rows if r[i] is not None])) for i in (1, 2, 3, 4))
    rows.append((None, *means))
    return spark.createDataFrame(rows, "fold int, train_rmse double, valid_rmse double, "
                                       "train_r2 double, valid_r2 double")


def _prepared_split(spark, root, fit_prep=fit_vehicle_prep, features=PREP_FEATURES):
    """Priced listings with features fitted on the training part only."""
    df = _priced(_cars(spark, root))
    parts = split.random_split(df.select("id"), "id", 0.2, SEED)
    data = df.join(parts, "id")
    train_raw = data.where(F.col("split") == "train")
    prep = fit_prep(train_raw, fresh_path(spark, "cars", "holdout_log_counts"))
    data = prep.transform(data)
    train = data.where(F.col("split") == "train")
    scaler = encode.fit_standard(train, features)
    data = scaler.transform(data).cache()
    return data.where(F.col("split") == "train"), data.where(F.col("split") == "test")


def random_fourier(features: list[str], n: int, gamma: float, seed: int):
    """Random Fourier features approximating an RBF kernel exp(-gamma |x - y|^2), as one array
    column computed by higher-order functions (compact code for any ``n``)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2 * gamma), size=(n, len(features)))
    b = rng.uniform(0, 2 * math.pi, size=n)
    weights = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in w])
    shifts = F.array(*[F.lit(float(v)) for v in b])
    x = F.array(*[F.col(f).cast("double") for f in features])
    scale = math.sqrt(2.0 / n)
    return F.transform(weights, lambda row, j: F.cos(
        F.aggregate(F.zip_with(row, x, lambda a, c: a * c), F.lit(0.0), lambda s, v: s + v)
        + F.element_at(shifts, j + 1)) * F.lit(scale))


PRICE_BAND = 0.1  # log prices this far off cost nothing


def _kernel_model(train: DataFrame, features: list[str] = PREP_FEATURES, n_rff: int = 100,
                  gamma: float = 0.2):
    """Support-vector regressor of log1p(price) on random Fourier features of the RBF kernel."""
    rff = random_fourier(features, n_rff, gamma, SEED)
    known = stored(train.select(rff.alias("z"), F.log1p(F.col("price").cast("double")).alias("y")), "kernel_features")
    b, w = support_vector_regression(known, [F.get("z", F.lit(i)) for i in range(n_rff)], F.col("y"), PRICE_BAND, l2=1.0)

    def predict(d: DataFrame) -> DataFrame:
        dot = F.aggregate(F.zip_with(rff, F.lit(w.tolist()), lambda x, v: x * v), F.lit(b), lambda s, v: s + v)
        return d.select("*", F.expm1(dot).alias("prediction"))
    return predict


def kernel_regression(spark: SparkSession, root: str) -> DataFrame:
    train, test = _prepared_split(spark, root)
    predict = _kernel_model(train)
    return predict(test).select("id", "price", "prediction")


def _forest(train: DataFrame, features: list[str] = PREP_FEATURES):
    pipe = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"),
                            RandomForestRegressor(labelCol="price", featuresCol="features",
                                                  numTrees=100, maxDepth=8, seed=SEED)])
    model = pipe.fit(train.withColumn("price", F.col("price").cast("double")))
    return lambda d: model.transform(d).drop("features")


def forest_regression(spark: SparkSession, root: str) -> DataFrame:
    train, test = _prepared_split(spark, root)
    return _forest(train)(test).select("id", "price", "prediction")


def _linear(train: DataFrame, kind: str, features: list[str]):
    m = moments(train, [*features, "price"])
    if kind == "linear_regression":
        b, w = ridge(m, features, "price", 0.0)
    elif kind == "ridge_regression":
        b, w = ridge(m, features, "price", 200.0)
    elif kind == "lasso_regression":
        b, w = elastic_net(m, features, "price", 200.0, 1.0)
    else:
        b, w = elastic_net(m, features, "price", 10.0, 0.15)
    return lambda d: d.select("*", linear_predict(features, w, b).alias("prediction"))


MODELS = ["linear_regression", "ridge_regression", "lasso_regression", "elastic_net",
          "kernel_regression", "forest_regression"]


def _fitter(kind: str, features: list[str]):
    if kind == "kernel_regression":
        return lambda train: _kernel_model(train, features)
    if kind == "forest_regression":
        return lambda train: _forest(train, features)
    return lambda train: _linear(train, kind, features)


def _scores(d: DataFrame) -> dict[str, float]:
    r = metrics.regression_stats(d, "price", "prediction")
    clipped = d.select("price", F.greatest("prediction", F.lit(0.0)).alias("p"))
    return {"rmse": r["rmse"], "r2": r["r2"], "rmsle": metrics.rmsle(clipped, "price", "p")[1]}


def _leaderboard(spark: SparkSession, train: DataFrame, test: DataFrame,
                 features: list[str]) -> DataFrame:
    """Train, mean cross-validated and held-out rmse, r2 and rmsle per model."""
    folded = split.kfold(train, "id", 5, SEED).cache()
    rows = []
    for kind in MODELS:
        fit = _fitter(kind, features)
        predict = fit(train)
        tr_s, te_s = _scores(predict(train)), _scores(predict(test))
        cv = []
        for f in range(5):
            p = fit(folded.where(F.col("fold") != f))
            cv.append(_scores(p(folded.where(F.col("fold") == f))))
        for metric in ("rmse", "r2", "rmsle"):
            vals = [c[metric] for c in cv if c[metric] is not None]
            rows.append((kind, metric, tr_s[metric], float(np.mean(vals)) if vals else None,
                         te_s[metric]))
    return spark.createDataFrame(rows, "model string, metric string, train double, "
                                       "validation double, test double")


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard of all regressors on the prepared listings."""
    return _leaderboard(spark, *_prepared_split(spark, root), PREP_FEATURES)


def vehicle_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Pick the regressor with the lowest cross-validated rmsle, refit it on all priced listings
    and price every unpriced car (never negative); export and leaderboard are written."""
    parts = _prepared_split(spark, root, fit_pricing_prep, PRICING_FEATURES)
    board = _leaderboard(spark, *parts, PRICING_FEATURES).cache()
    board.write.mode("overwrite").parquet(fresh_path(spark, "cars", "leaderboard"))
    best = board.where(F.col("metric") == "rmsle").orderBy("validation", "model").first()["model"]
    df = _cars(spark, root)
    priced = _priced(df)
    prep = fit_pricing_prep(priced, fresh_path(spark, "cars", "final_log_counts"))
    data = prep.transform(df)
    scaler = encode.fit_standard(data.where(F.col("price").isNotNull()), PRICING_FEATURES)
    data = scaler.transform(data).cache()
    predict = _fitter(best, PRICING_FEATURES)(data.where(F.col("price").isNotNull()))
    out = predict(data.where(F.col("price").isNull())).select(
        "id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("price"))
    out.write.mode("overwrite").option("header", True).csv(fresh_path(spark, "cars", "export"))
    return out


# ------------------------------------------------------- SQL checks (run by the tests in DuckDB)

FUEL_NORMALIZED_SQL = """
SELECT id, CASE WHEN lower(fuel_type) IS NULL OR lower(fuel_type) IN ('–', 'not supported')
                THEN 'other' ELSE lower(fuel_type) END AS fuel_type
FROM car_listings"""

TEXT_FILLED_SQL = """
SELECT id, coalesce(brand, 'none reported') AS brand, coalesce(model, 'none reported') AS model,
       CASE WHEN lower(fuel_type) IS NULL OR lower(fuel_type) IN ('–', 'not supported')
            THEN 'other' ELSE lower(fuel_type) END AS fuel_type,
       coalesce(engine, 'none reported') AS engine,
       coalesce(transmission, 'none reported') AS transmission,
       coalesce(ext_col, 'none reported') AS ext_col, coalesce(int_col, 'none reported') AS int_col,
       coalesce(accident, 'none reported') AS accident,
       coalesce(clean_title, 'none reported') AS clean_title
FROM car_listings"""

ONE_SIDED_VALUES_SQL = "WITH c AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, price IS NOT NULL AS priced FROM car_listings "
    f"WHERE {c} IS NOT NULL" for c in ["brand", "model", "fuel_type", "transmission", "ext_col",
                                       "int_col", "accident", "clean_title"]) + """)
SELECT "column", value,
       CASE WHEN bool_and(priced) THEN 'priced_only' ELSE 'unpriced_only' END AS side
FROM c GROUP BY "column", value HAVING bool_and(priced) OR NOT bool_or(priced)"""

LISTING_FOLDS_SQL = """
WITH h AS (SELECT id, ('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 15))::BIGINT AS h
           FROM car_listings WHERE price IS NOT NULL)
SELECT id, CAST((row_number() OVER (ORDER BY h, id) - 1) % 5 AS INTEGER) AS fold FROM h"""

FEW_VALUES_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", COUNT(DISTINCT {c}) AS n_distinct FROM car_listings"
    for c in ["brand", "model", "model_year", "milage", "fuel_type", "engine", "transmission",
              "ext_col", "int_col", "accident", "clean_title", "price"]) + ") WHERE n_distinct <= 10"
