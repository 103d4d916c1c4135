"""Looking at tables and dividing them: summaries, spot checks, tidy names, score boards, holdouts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import quote
from ..sources.tables import nan_to_null, read_table
from .transfers import deliveries

TABLES = ["transactions", "loan_applications", "credit_history", "policies", "car_listings",
          "survey_responses", "reviews", "trials", "entity_gazetteer", "model_scores",
          "loan_holdout"]
HEAD_ROWS, TAIL_ROWS, SPOT_POSITION = 5, 10, 10_250


def column_counts(df: DataFrame, table: str) -> list[tuple]:
    """(table, position, column, type, rows, non-missing values) for every column, in one pass."""
    row = df.agg(F.count(F.lit(1)), *[F.count(F.col(quote(c))) for c in df.columns]).first()
    return [(table, i, f.name, f.dataType.simpleString(), row[0], row[i + 1])
            for i, f in enumerate(df.schema.fields)]


def table_info(spark: SparkSession, root: str) -> DataFrame:
    """Size of every input table and the type and filled values of its columns."""
    rows = [r for t in TABLES for r in column_counts(nan_to_null(read_table(spark, root, t)), t)]
    return spark.createDataFrame(rows, "table string, position int, column string, type string, "
                                       "n_rows long, n_non_null long")


def with_tidy_names(df: DataFrame) -> DataFrame:
    """Column names in lower case with underscores for spaces; fails if two would be the same."""
    names = [c.lower().replace(" ", "_") for c in df.columns]
    clashes = {n for n, k in Counter(names).items() if k > 1}
    if clashes:
        found = [c for c, n in zip(df.columns, names) if n in clashes]
        raise ValueError(f"columns would get the same name: {found}")
    return df.toDF(*names)


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    return with_tidy_names(read_table(spark, root, "transactions"))


def metric_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean training, validation and test score of every model and metric."""
    scores = nan_to_null(read_table(spark, root, "model_scores")).where(F.col("score").isNotNull())
    means = [F.avg(F.when(F.col("split") == s, F.col("score"))).alias(f"{s}_score")
             for s in ("train", "validation", "test")]
    return scores.groupBy("metric", "model").agg(*means)


METRIC_PIVOT_SQL = """
SELECT metric, model, AVG(score) FILTER (split = 'train') AS train_score,
       AVG(score) FILTER (split = 'validation') AS validation_score,
       AVG(score) FILTER (split = 'test') AS test_score
FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY metric, model"""


def divide_by_keys(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` the one-column table ``keys`` lists, and all other rows."""
    listed = keys.toDF(key).where(F.col(key).isNotNull()).distinct()
    return df.join(listed, key, "left_semi"), df.join(listed, key, "left_anti")


def select_by_keys(spark: SparkSession, root: str) -> DataFrame:
    """Loan applications held out for testing and the rest, told apart by ``part``."""
    df = read_table(spark, root, "loan_applications")
    held, rest = divide_by_keys(df, read_table(spark, root, "loan_holdout").select("application_id"),
                                "id")
    both = held.withColumn("part", F.lit("holdout")).unionByName(
        rest.withColumn("part", F.lit("rest")))
    return both.select(*df.columns, "part")


HOLDOUT_PARTS_SQL = """
SELECT a.*, CASE WHEN id IN (SELECT application_id FROM loan_holdout
                             WHERE application_id IS NOT NULL)
                 THEN 'holdout' ELSE 'rest' END AS part
FROM loan_applications a"""


def head_tail(spark: SparkSession, root: str) -> DataFrame:
    """First and last transfers by id and one between them, with their places in that order.

    Only sorted limits are used, so no task sees more than the rows up to the spot position.
    """
    df = deliveries(spark, root)
    n = df.count()

    def rows(name: str, start: int, length: int) -> DataFrame:
        from_end = start > n // 2
        order = F.desc("txn_id") if from_end else F.asc("txn_id")
        skipped = n - start - length if from_end else start
        part = df.orderBy(order).offset(skipped).limit(length)
        above = F.row_number().over(Window.orderBy("txn_id")) - 1
        return part.select(F.lit(name).alias("slice"), (above + start).cast("long").alias("position"),
                           *df.columns)

    tail = min(TAIL_ROWS, n)
    parts = [rows("head", 0, min(HEAD_ROWS, n)), rows("tail", n - tail, tail)]
    if n > SPOT_POSITION:
        parts.append(rows("row", SPOT_POSITION, 1))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
