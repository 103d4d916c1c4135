"""Feature selection on both tables, and text models trained in epochs, on rows made up for the tests."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tabforge.operators.epochs import SLOTS, order_features, positive_chance, train_in_epochs
from tabforge.plans import policies
from tests.test_plans import write_table


def policy_rows(n, seed):
    pick = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        age = float(pick.integers(18, 80))
        smokes = str(pick.choice(["No", "Yes"]))
        rows.append({"id": i, "age": age if i % 11 else None, "annual_income": 1000 * age + float(pick.normal()),
                     "credit_score": float(pick.integers(300, 850)), "health_score": 7.7, "smoking_status": smokes,
                     "exercise_frequency": "Daily" if smokes == "No" else "Rarely", "location": ["Urban", "urban", None][i % 3],
                     "premium_amount": float(pick.integers(100, 900)) if i % 4 else None})
    rows[0]["location"] = "Moon"  # only seen where the premium is unknown
    return rows


def remaining_features(rows):
    """All cells that should remain, by plain pandas."""
    df = pd.DataFrame(rows).reindex(columns=["id", *policies.NUMERIC, *policies.CATEGORICAL, "premium_amount"])
    priced = df["premium_amount"].notna()
    features = {c: df[c].astype(float).fillna(df.loc[priced, c].astype(float).mean()) for c in policies.NUMERIC}
    for c in policies.CATEGORICAL:
        counts = df.loc[priced, c].dropna().value_counts()
        common = min(counts[counts == counts.max()].index) if len(counts) else None
        for v in sorted(counts.index):
            features[f"{c}_{v}"] = (df[c].where(df[c].notna(), common) == v).astype(float)
    names = list(features)
    r = pd.DataFrame(features)[priced].apply(lambda x: x if x.nunique() > 1 else x * np.nan).corr().abs()
    kept = [a for i, a in enumerate(names) if not any(r.loc[a, b] > 0.8 for b in names[i + 1:])]
    return {("training" if priced[i] else "scoring", int(df["id"][i]), at, name): features[name][i]
            for i in range(len(df)) for at, name in enumerate(kept)}


def test_collinear_features_leave_both_tables(spark, tmp_path):
    rows = policy_rows(120, 5)
    root = write_table(spark, tmp_path, "policies", rows)
    got = {tuple(r)[:4]: r["value"] for r in policies.drop_collinear(spark, root).collect()}
    want = remaining_features(rows)
    assert got.keys() == want.keys()
    assert not {"age", "smoking_status_No"} & {name for *_, name in got}
    for cell, value in want.items():
        assert (got[cell] is None and np.isnan(value)) or abs(got[cell] - value) < 1e-9


def test_no_priced_policy_keeps_all_features(spark, tmp_path):
    root = write_table(spark, tmp_path, "policies", [{"id": 1, "age": 30.0, "location": "Urban"}])
    got = policies.drop_collinear(spark, root).orderBy("position").collect()
    assert [r["feature"] for r in got] == policies.NUMERIC and {r["part"] for r in got} == {"scoring"}


def test_epochs_learn_the_order_of_words(spark):
    pick = np.random.default_rng(1)
    rows = []
    for i in range(900):
        words = [f"w{j}" for j in pick.integers(0, 30, 6)]
        label = i % 2
        at = int(pick.integers(0, 6))
        words[at:at] = ["not", "good"] if label else ["good", "not"]
        rows.append((i, words, label, i % 5 == 0))
    df = spark.createDataFrame(rows, "id long, tokens array<string>, label int, valid boolean").repartition(3)
    coded = df.withColumn("slots", order_features(F.col("tokens"))).cache()
    weights, curve = train_in_epochs(coded.where("id < 700"), part_rows=300)
    assert [row[0] for row in curve] == list(range(1, len(curve) + 1)) and sum(row[3] for row in curve) == 1
    best = next(row for row in curve if row[3])
    assert best[2] == min(row[2] for row in curve) < np.log(2)
    new = coded.where("id >= 700").select("label", positive_chance(spark, weights)("slots").alias("p")).collect()
    assert np.mean([(r["p"] >= 0.5) == r["label"] for r in new]) > 0.95


def test_epochs_without_rows_or_words(spark):
    none = spark.createDataFrame([], "slots array<int>, label int, valid boolean")
    weights, curve = train_in_epochs(none)
    assert not weights.any() and len(weights) == SLOTS and curve == [(1, None, None, False)]
    empty = spark.createDataFrame([([],), (["a"],)], "tokens array<string>").select(order_features(F.col("tokens")).alias("slots"))
    assert [r[0] for r in empty.select(positive_chance(spark, weights)("slots")).collect()] == [0.5, 0.5]
