"""Durable stores, checked reads and persisted fitted transforms."""

import os

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tabforge.operators import clean, encode
from tabforge.operators.fitted import FittedTransform
from tabforge.plans.trials import unfinished_trials
from tabforge.sources import tables
from tabforge.sources.stores import TrialLog, cached_dataset


def test_checked_read_rejects_a_wrong_type(spark, tmp_path):
    # A made-up reviews table whose id is stored as text instead of a long.
    spark.createDataFrame([("1", "fine", 1)], "review_id string, text string, label int") \
        .write.parquet(str(tmp_path / "reviews.parquet"))
    with pytest.raises(tables.SchemaMismatch):
        tables.read_table(spark, str(tmp_path), "reviews")


def test_nan_becomes_null(spark, tmp_path):
    spark.createDataFrame([(1, float("nan"), "x", 5.0)],
                          "id long, age double, gender string, premium_amount double") \
        .write.parquet(str(tmp_path / "t.parquet"))
    df = tables.nan_to_null(spark.read.parquet(str(tmp_path / "t.parquet")))
    assert df.first().age is None


def test_cached_dataset_reuses_and_rebuilds(spark, tmp_path):
    loc = str(tmp_path / "cache")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)
    a, rebuilt = cached_dataset(spark, loc, build)
    b, again = cached_dataset(spark, loc, build)
    assert rebuilt and not again and a.count() == b.count() == 5 and len(calls) == 1
    _, forced = cached_dataset(spark, loc, build, force=True)
    assert forced and len(calls) == 2
    # An interrupted write (a version folder without its completion marker) is never reused.
    version = spark.read.text(os.path.join(loc, "CURRENT")).first()[0].strip()
    for marker in ("_SUCCESS", "._SUCCESS.crc"):
        path = os.path.join(loc, version, marker)
        if os.path.exists(path):
            os.remove(path)
    _, rebuilt_again = cached_dataset(spark, loc, build)
    assert rebuilt_again and len(calls) == 3


def test_trial_log_appends_and_resume_lists_unfinished(spark, tmp_path):
    log = TrialLog(spark, str(tmp_path / "log"), "study_name string, number int, state string")
    log.append([("s", 0, "COMPLETE"), ("s", 1, "RUNNING")])
    log.append([("s", 2, "FAIL")])
    todo = unfinished_trials(log.read(), planned=4).orderBy("number").collect()
    assert [(r.number, r.was_started) for r in todo] == [(1, True), (3, False)]


def test_fitted_transform_round_trips_in_a_pipeline(spark, tmp_path):
    train = spark.createDataFrame([(1.0, "a"), (None, "b"), (3.0, None)], "x double, c string")
    stages = [clean.fit_mean_imputer(train, ["x"]), clean.fit_mode_imputer(train, ["c"]),
              encode.fit_one_hot(train, ["c"], drop=False)]
    model = PipelineModel(stages=stages)
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    rows = lambda m: sorted(tuple(r) for r in m.transform(train).collect())
    assert rows(model) == rows(again)
    assert isinstance(again.stages[0], FittedTransform)
    assert again.transform(train).where(F.col("x").isNull()).count() == 0
