"""Similarity join and fingerprints against exact set comparisons."""

import hashlib
import random

import pytest

from tabforge.llm.components import connected_components
from tabforge.llm.fingerprints import successive_fingerprints
from tabforge.llm.similarity_join import similarity_components
from tests.llm.samples import ODD_TEXTS, documents, made_up_text, plain_words, runs


def _near_copies(base, copies, edits, seed):
    pick, words = random.Random(seed), base.split()
    for _ in range(copies):
        copy = list(words)
        for at in pick.sample(range(len(copy)), edits):
            copy[at] = f"edit{pick.randint(0, 10 ** 6)}"
        yield " ".join(copy)


@pytest.mark.parametrize("length,percent", [(4, 85), (5, 80)])
def test_components_match_all_pairs(spark, length, percent):
    shared = made_up_text(99, 50)
    texts = [*ODD_TEXTS, *[made_up_text(i) for i in range(10)], *[made_up_text(3)] * 4,
             *_near_copies(made_up_text(50, 200), 40, 3, 1), *_near_copies(made_up_text(51, 200), 40, 5, 2),
             *[f"{made_up_text(100 + i, 80)} {shared}" for i in range(20)]]
    got = {r.doc_id: r for r in similarity_components(documents(spark, texts), shingle_words=length, percent=percent).collect()}
    sets = [runs(plain_words(t), length) for t in texts]
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    assert [got[i].component for i in range(len(texts))] == [find(i) for i in range(len(texts))]
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (9, "other words")],
                               "doc_id long, text string")
    assert sorted(str(r.component) for r in similarity_components(df).collect()) == ["7", "7", "7", "9"]
    assert similarity_components(df.limit(0)).count() == 0


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_fingerprints_follow_exact_similarity(spark):
    texts = [*ODD_TEXTS[:8], *[made_up_text(i, 300) for i in range(10)], made_up_text(9, 300)]
    rows = {r.doc_id: r for r in successive_fingerprints(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for likeness, other in ((rows[i].near_edited, edited), (rows[i].near_next, after)):
            a, b = runs(plain_words(text), 5), runs(plain_words(other), 5)
            assert abs(likeness - (len(a & b) / len(a | b) if a | b else 1)) < 0.15
    assert rows[17].fingerprint == rows[18].fingerprint != rows[16].fingerprint
    assert successive_fingerprints(documents(spark, ["x"]).limit(0)).count() == 0
