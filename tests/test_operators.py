"""Hand-computed cases, brute-force comparisons and properties of the operators.

Inputs here are small rows built by the tests (made up for the test), including NULLs,
repeated rows and ties.
"""

import math
import re

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tabforge.functions.linalg import elastic_net, moments, ridge
from tabforge.functions.ranking import largest_remainder
from tabforge.operators import clean, encode, metrics, profile, split, text
from tabforge.plans.policies import stopping_round


def test_sequential_iqr_hand_case(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in
                                enumerate([1, 2, 3, 4, 5, 6, 7, 12, 100])], "id long, x double")
    kept, fences = clean.sequential_iqr(df, ["x"])
    assert sorted(r.x for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 7, 12]
    assert fences[0]["q1"] == 3 and fences[0]["q3"] == 7
    kept_q1, _ = clean.sequential_iqr(df, ["x"], upper_anchor="q1")
    assert sorted(r.x for r in kept_q1.collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    assert clean.modes(df, ["c"]) == {"c": "a"}
    out = clean.fit_mode_imputer(df, ["c"]).transform(df)
    assert sorted(r.c for r in out.collect()) == ["a", "a", "a", "b", "b"]


def test_scalers_hand_cases(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, None)], "x double, k double")
    std = encode.fit_standard(df, ["x", "k"]).transform(df).collect()
    assert [r.x for r in std] == [-1.0, 1.0, None]
    assert [r.k for r in std] == [0.0, 0.0, None]
    mm = encode.fit_minmax(df, ["k"]).transform(df).collect()
    assert [r.k for r in mm] == [0.0, 0.0, None]


def test_one_hot_unseen_and_null_give_zeros(spark):
    train = spark.createDataFrame([("A",), ("B",)], "c string")
    test = spark.createDataFrame([("C",), (None,), ("A",)], "c string")
    out = encode.fit_one_hot(train, ["c"]).transform(test).collect()
    assert [(r.c_A, r.c_B) for r in out] == [(0, 0), (0, 0), (1, 0)]


def test_count_encodings(spark, tmp_path):
    df = spark.createDataFrame([("x",), ("x",), ("x",), ("y",)], "c string")
    share = encode.fit_count_lookup(df, "c", "c_share", str(tmp_path / "s"), "share")
    logc = encode.fit_count_lookup(df, "c", "c_log", str(tmp_path / "l"), "log1p")
    got = {r.c: (r.c_share, r.c_log) for r in logc.transform(share.transform(df)).collect()}
    assert got["x"][0] == 0.75 and got["y"][0] == 0.25
    assert math.isclose(got["x"][1], math.log(4)) and math.isclose(got["y"][1], math.log(2))


def test_ridge_and_lasso_hand_cases(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 5.0), (3.0, 5.0), (4.0, 12.0)],
                               "x double, y double")
    m = moments(df, ["x", "y"])
    b, w = ridge(m, ["x"], "y", 0.0)
    assert math.isclose(w[0], 3.0) and math.isclose(b, -1.5)
    _, w = ridge(m, ["x"], "y", 2.0)
    assert math.isclose(w[0], 15 / 7)
    _, w = elastic_net(m, ["x"], "y", 1.0, 1.0)
    assert math.isclose(w[0], 2.2, rel_tol=1e-9)


def test_confusion_metrics_hand_case(spark):
    rows = [(1, 1)] * 2 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 5
    df = spark.createDataFrame(rows, "y int, p int")
    c = metrics.confusion(df, "y", "p")
    assert c == {"tp": 2, "fp": 1, "fn": 2, "tn": 5}
    assert math.isclose(metrics.fbeta_value(c, 1), 4 / 7)
    assert math.isclose(metrics.fbeta_value(c, 2), 10 / 19)
    assert math.isclose(metrics.fbeta_value(c, 3), 20 / 39)
    assert math.isclose(metrics.roc_auc(df, "y", "p"), 2 / 3)


def test_rmsle_rejects_negative(spark):
    df = spark.createDataFrame([(1.0, -1.0)], "y double, p double")
    with pytest.raises(metrics.NegativeValueError):
        metrics.rmsle(df, "y", "p")


def test_largest_remainder_quota():
    assert largest_remainder({0: 7, 1: 3}, 0.4) == {0: 3, 1: 1}
    assert sum(largest_remainder({0: 5, 1: 5, 2: 1}, 0.5).values()) == 6


def test_splits_are_exact_and_stable(spark):
    df = spark.range(0, 1003).select(F.col("id"), (F.col("id") % 7 == 0).cast("int").alias("y"))
    a = {r.id: r.split for r in split.random_split(df, "id", 0.2, 42).collect()}
    b = {r.id: r.split for r in split.random_split(df.repartition(5), "id", 0.2, 42).collect()}
    assert a == b and sum(v == "test" for v in a.values()) == math.ceil(0.2 * 1003)
    s = split.stratified_split(df, "id", "y", 0.4, 42).groupBy("y", "split").count().collect()
    counts = {(r.y, r.split): r["count"] for r in s}
    assert counts[(1, "test")] + counts[(0, "test")] == math.ceil(0.4 * 1003)
    folds = split.kfold(df, "id", 5, 42).groupBy("fold").count().collect()
    assert sorted(r["count"] for r in folds) == [200, 200, 201, 201, 201]
    sk = split.stratified_kfold(df, "id", "y", 5, 42).groupBy("y", "fold").count().collect()
    for cls in (0, 1):
        sizes = [r["count"] for r in sk if r.y == cls]
        assert max(sizes) - min(sizes) <= 1


def test_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 10]], "v double")
    h = profile.equal_width_bins(df, "v", 5).orderBy("bin").collect()
    assert [r.n for r in h] == [2, 2, 1, 0, 1]
    assert sum(r.n for r in h) == 6


def test_text_hand_cases(spark):
    df = spark.createDataFrame([(1, "It's 10/10, GREAT!")], "id long, t string")
    row = df.select(text.clean_text(F.col("t")).alias("c")).first()
    assert row.c == "its  great"
    words = df.select(text.space_words(text.clean_text(F.col("t"))).alias("w")).first().w
    assert words == ["its", "great"]
    assert text.normalize_tokens("It's 10/10, GREAT!") == \
        ["it", "'", "s", "10", "/", "10", ",", "great", "!"]


def test_word_vocabulary_first_appearance(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["b", "c"])],
                                 "id long, w array<string>")
    v = {r.word: r.word_id for r in text.word_vocabulary(docs, "id", "w").collect()}
    assert v == {"a": 2, "b": 3, "c": 4}


def test_padding_and_coverage_hand_case(spark):
    df = spark.createDataFrame([([5, 1],)], "ids array<int>")
    row = df.select(text.pad_to(F.col("ids"), 4).alias("p"),
                    text.mask_for(F.col("ids"), 4).alias("m")).first()
    assert row.p == [5, 1, 0, 0] and row.m == [1, 1, 0, 0]


def test_wordpiece_greedy_longest_match():
    vocab = {"[UNK]": 1, "un": 5, "##aff": 6, "##able": 7}
    assert text.wordpiece_ids("unaffable", vocab) == [5, 6, 7]
    assert text.wordpiece_ids("xyz", vocab) == [1]
    # Greedy matching never backtracks: a longer first piece that strands the rest is [UNK].
    assert text.wordpiece_ids("unaffable", {**vocab, "una": 8}) == [1]


def test_phrase_mentions_are_leftmost_longest(spark, monkeypatch):
    # Made-up phrases and texts with symbols at either end, repeats, overlaps and gaps.
    phrases = ["Port Cassick", "first", "the first ten minutes", "ten", "minutes first", "$5", "5%", "é", "a  b", ".", None, ""]
    texts = ["Port Cassick fair, the first ten minutes, first!", "firsts first.first xfirst", "$5% cost$5 5%", None, "",
             "the first ten minutes first", "É é éa a  b a b", "ten\nten\tten中 中 ten"] + ["first " * 3000]
    pattern = "|".join(re.escape(p) for p in sorted(filter(None, phrases), key=len, reverse=True))
    bounded = regex.compile(r"(?<![\p{L}\p{N}])(?:" + pattern + r")(?![\p{L}\p{N}])")
    want = sorted((1, hit) for t in texts for hit in bounded.findall(t or ""))
    df = spark.createDataFrame([(1, t) for t in texts], "id long, t string")
    listed = spark.createDataFrame([(p,) for p in phrases + phrases[:2]], "phrase string")
    for limit in (text.BROADCAST_PHRASES, 2):
        monkeypatch.setattr(text, "BROADCAST_PHRASES", limit)
        assert sorted(map(tuple, text.phrase_mentions(df, "id", "t", listed, "phrase").collect())) == want
    assert text.phrase_mentions(df, "id", "t", listed.limit(0), "phrase").collect() == []


def test_fast_normalisation_matches_per_character_version():
    # Made-up strings covering control characters, accents, CJK, zero-width and punctuation.
    samples = ["It's 10/10, GREAT!", "a\x00b​c\tDéjà 中文 ok。", "", None,
               "Ａｂｃ — “quoted” ½ ﬁ\r\nend", "x�y <br /><br />z"]
    for s in samples:
        assert text.normalize_tokens(s) == text._normalize_tokens_by_char(s)


def test_positions_keep_rows_without_a_group(spark):
    from tabforge.functions.ranking import ordered_positions
    rows = [(i, None if i % 4 == 0 else i % 2) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, label int")
    got = ordered_positions(df, "id", groups=["label"]).collect()
    assert len(got) == 100
    assert sorted(r.position for r in got if r.label is None) == list(range(25))


def test_auc_of_an_empty_table_is_null(spark):
    from tabforge.operators.metrics import roc_auc
    assert roc_auc(spark.createDataFrame([], "y int, s double"), "y", "s") is None


def test_tidy_names_refuse_collisions(spark):
    import pytest
    from tabforge.plans.inspection import with_tidy_names
    df = spark.createDataFrame([(1, 2)], "`First Name` int, B int")
    assert with_tidy_names(df).columns == ["first_name", "b"]
    with pytest.raises(ValueError, match="First Name"):
        with_tidy_names(spark.createDataFrame([(1, 2)], "`First Name` int, first_name int"))


def test_boosting_stops_after_the_first_gap_without_gain():
    errors = [5.0, 4.0, 4.5, 4.0, 4.2, 1.0]
    assert stopping_round(errors, 3) == 5
    assert stopping_round(errors, 4) is None


def test_wordpiece_learns_beside_rare_characters(spark):
    from tabforge.operators.text import learn_wordpiece
    words = spark.createDataFrame([("kato\u20ac", 1), ("kato\u2603", 1), ("\u20aclumi", 1), ("\u2603lumi", 1)], "word string, n long")
    vocab = learn_wordpiece(words.where("word like 'kato%'"), vocab_size=100)
    assert "kato" in vocab and "\u20ac" not in vocab
    assert "##lumi" in learn_wordpiece(words.where("word like '%lumi'"), vocab_size=100)
