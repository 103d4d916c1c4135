"""Boosted trees as a pipeline stage, on rows made up for the tests."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabforge.operators import boosted_trees
from tabforge.operators.boosted_trees import BoostedTrees


def table(spark, n=1500):
    pick = np.random.default_rng(3)
    x = pick.normal(size=(n, 2))
    rows = [(i, float(a), float(b) if i % 11 else None, int(a * b > 0.2), float(3 * a + 7)) for i, (a, b) in enumerate(x)]
    return spark.createDataFrame(rows, "id long, a double, b double, label int, amount double")


def fit(df, *args, **more):
    vector = VectorAssembler(inputCols=["a", "b"], outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[vector, BoostedTrees(*args, **more)]).fit(df)


def jobs(spark, name, action):
    spark.sparkContext.setJobGroup(name, name)
    try:
        return action(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_jobs_do_not_grow_with_rounds(spark):
    df = table(spark, 300)
    few, many = (jobs(spark, f"rounds {n}", lambda: fit(df, "label", True, n, 3, 0.1))[1] for n in (2, 80))
    assert 0 < few == many


@pytest.mark.parametrize("block_rows", [boosted_trees.BLOCK_ROWS, 500])
def test_saved_trees_score_equal_rows_alike_in_any_batch(spark, monkeypatch, tmp_path, block_rows):
    monkeypatch.setattr(boosted_trees, "BLOCK_ROWS", block_rows)
    df = table(spark)
    model = fit(df.where("id % 3 > 0"), "label", True, 60, 3, 0.2)
    model.write().save(str(tmp_path / "model"))
    scores = {r.id: r.probability for r in model.transform(df).collect()}
    again = PipelineModel.load(str(tmp_path / "model")).transform(df.where("id % 2 = 0").repartition(5)).collect()
    assert all(r.probability == scores[r.id] for r in again) and len(again) == 750
    right = [r.label == r.prediction for r in model.transform(df.where("id % 3 = 0")).collect()]
    assert np.mean(right) > 0.85


def test_numbers_errors_and_importances(spark):
    df = table(spark)
    trees = fit(df, "amount", False, 40, 3, 0.2).stages[-1]
    vectors = VectorAssembler(inputCols=["a", "b"], outputCol="features", handleInvalid="keep").transform(df)
    errors = trees.errors_by_round(vectors, "amount")
    last = trees.transform(vectors).agg(F.avg((F.col("prediction") - F.col("amount")) ** 2)).first()[0]
    assert len(errors) == 40 and errors[-1] == pytest.approx(last) and errors[-1] < errors[0] / 20
    assert trees.importances().sum() == pytest.approx(1) and trees.importances()[0] > 0.95


def test_weights_one_label_and_no_rows(spark):
    df = table(spark, 200).withColumn("w", F.when(F.col("label") == 1, 0.0).otherwise(1.0))
    assert {r.prediction for r in fit(df, "label", True, 5, 2, 0.3, weight="w").transform(df).collect()} == {0.0}
    assert {r.prediction for r in fit(df.withColumn("label", F.lit(1)), "label", True, 5, 2, 0.3).transform(df).collect()} == {1.0}
    none = fit(df.limit(0), "label", True, 5, 2, 0.3).transform(df.limit(3)).collect()
    assert [list(r.probability) for r in none] == [[0.5, 0.5]] * 3
