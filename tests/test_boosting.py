"""Search draws, the shared trial log and block-wise boosted trees, on rows made up for the tests."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.operators import boosting
from tabforge.plans.fraud_search import mean_f2, threshold_table
from tabforge.sources.stores import TrialLog
SETTING = {"number": 3, "max_depth": 3, "learning_rate": 0.2, "n_estimators": 40, "subsample": 0.8, "colsample_bytree": 1.0}


def test_writers_at_once_lose_no_trials(spark, tmp_path):
    def write(writer):
        log = TrialLog(spark, str(tmp_path / "log"), "writer int, number int")
        for number in range(4):
            log.append([(writer, number)])

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(4)))
    log = TrialLog(spark, str(tmp_path / "log"), "writer int, number int")
    assert sorted(map(tuple, log.read().collect())) == [(w, n) for w in range(4) for n in range(4)]


def table(spark, n=1200):
    pick = np.random.default_rng(8)
    x = pick.normal(size=(n, 3))
    y = (x[:, 0] * x[:, 1] > 0.2).astype(int)
    rows = [("p", i, int(y[i]) if i % 10 else None, i % 3 - (i % 3 == 2) * 3, float(a) if i % 17 else None, float(b), float(c))
            for i, (a, b, c) in enumerate(x)]
    return spark.createDataFrame(rows, "part string, key long, label int, fold int, a double, b double, c double"), y


@pytest.mark.parametrize("block_rows", [boosting.BLOCK_ROWS, 500])
def test_held_out_rows_are_scored_well_and_once(spark, monkeypatch, block_rows):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", block_rows)
    rows, y = table(spark)
    scores = boosting.held_out_scores(rows, ["a", "b", "c"], [SETTING, {**SETTING, "number": 4}]).toPandas()
    assert sorted(scores[scores.number == 3]["key"]) == [i for i in range(1200) if i % 3 < 2]
    assert set(scores.number) == {3, 4} and scores.probability.between(0, 1).all()
    right = (scores.probability > 0.5) == (y[scores["key"]] == 1)
    assert right.mean() > 0.85
    again = boosting.held_out_scores(rows.repartition(5), ["a", "b", "c"], [SETTING]).toPandas()
    merged = scores[scores.number == 3].merge(again, on="key")
    assert np.allclose(merged.probability_x, merged.probability_y)


def test_held_out_labels_do_not_matter(spark):
    rows, _ = table(spark, 300)
    hidden = rows.withColumn("label", F.when(F.col("fold") != 0, F.col("label")))
    seen, blind = (boosting.held_out_scores(t.where("fold <> 1"), ["a", "b", "c"], [SETTING]).toPandas().set_index("key")
                   for t in (rows, hidden))
    assert np.allclose(seen.probability, blind.probability[seen.index])


def test_one_label_and_no_rows(spark):
    rows, _ = table(spark, 60)
    same = boosting.held_out_scores(rows.withColumn("label", F.lit(1)), ["a"], [SETTING]).collect()
    assert {r.probability for r in same} == {0.5}
    assert boosting.held_out_scores(rows.limit(0), ["a"], [SETTING]).collect() == []


def test_thresholds_by_hand(spark):
    scores = spark.createDataFrame([(1, 0.9), (0, 0.5), (1, 0.5), (0, 0.1)], "isFraud int, probability double")
    got = [tuple(r) for r in threshold_table(scores).orderBy("threshold").collect()]
    assert got == [(0.1, 4, 2, 0.5, 1.0, 10 / 12), (0.5, 3, 2, 2 / 3, 1.0, 10 / 11), (0.9, 1, 1, 1.0, 0.5, 5 / 9)]
    folds = scores.selectExpr("3 AS number", "isFraud AS fold", "isFraud AS label", "probability")
    assert mean_f2(folds) == {3: 0.5}


def test_a_tree_takes_the_best_cut_of_every_node_and_sums_each_leaf():
    pick = np.random.default_rng(3)
    codes = np.column_stack([pick.integers(0, top, 3000) for top in (31, 2, 32, 1, 2, 12)])
    slope, curve = pick.normal(size=3000) + (codes[:, 0] > 9) * (codes[:, 4] - 0.5), pick.random(3000)
    rows, columns, depth = np.flatnonzero(pick.random(3000) < 0.7), np.array([0, 1, 2, 3, 4]), 5
    leaf, value, splits = boosting._grow(boosting.by_column(codes), slope, curve, rows, columns, depth)

    def worth(at):
        return slope[at].sum() ** 2 / (curve[at].sum() + boosting.L2)

    nodes = {0: np.arange(3000)}
    for node in range((1 << depth) - 1):
        here = nodes[node]
        seen, column, cut = np.intersect1d(here, rows), splits["column"][node], splits["cut"][node]
        gains = [worth(low) + worth(high) - worth(seen) for c in columns for top in range(boosting.BINS - 1)
                 for low, high in [(seen[codes[seen, c] <= top], seen[codes[seen, c] > top])]
                 if min(curve[low].sum(), curve[high].sum()) >= boosting.MIN_WEIGHT]
        assert splits["gain"][node] == pytest.approx(max([0, *gains]), abs=1e-6)
        right = codes[here, column] > cut
        nodes[2 * node + 1], nodes[2 * node + 2] = here[~right], here[right]
    for i in range(1 << depth):
        here = nodes[(1 << depth) - 1 + i]
        seen = np.intersect1d(here, rows)
        assert (leaf[here] == i).all()
        assert value[i] == pytest.approx(-slope[seen].sum() / (curve[seen].sum() + boosting.L2), abs=1e-6)
