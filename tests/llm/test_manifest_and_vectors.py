"""The manifest, clustering and product search against plain Python on small made-up tables."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabforge.llm import clustering, merkle
from tabforge.llm.product_search import highest_products
from tabforge.llm.queries import document_manifest, embedding_clusters, nearest_embeddings
from tabforge.llm.vectors import LIMIT, whole_vectors

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, digest string, position int"
EMBEDDING = "vec_id long, embedding array<float>, label int, id string, v int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes, arity):
    """Root of a tree and the siblings (before, after) of each leaf, level by level."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + arity, len(nodes))) for i in range(0, len(nodes), arity)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    proofs[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    pick = random.Random(4)
    texts = [None, "", "one\ntwo", "\n", "é\n中", "plain", "long " * 50_000]
    sources = ["hot"] * 8 + ["b", "a", "é", None, ""]
    rows = [(i if i % 11 else None, pick.choice(texts), pick.choice(["en", None]), pick.choice(sources),
             pick.choice([5, None]), "x", i) for i in range(120)]
    rows += [(200, "alone", "en", "single", 5, "x", 1)] + [(7, "again\n", "en", "hot", 5, "x", 1)] * 9
    folder = tmp_path_factory.mktemp("documents")
    spark.createDataFrame(rows, DOCUMENT).repartition(5).write.parquet(str(folder / "documents.parquet"))
    return str(folder), rows


def test_manifest_equals_plain_trees(spark, documents):
    folder, rows = documents
    trees = defaultdict(list)
    for doc_id, text, lang, source, n_chars, *_ in rows:
        odd = doc_id is None or zlib.crc32(str(doc_id).encode()) % 2
        seen = text if text is None or odd else text.replace("\n", "")
        trees[source].append((doc_id is not None, doc_id or 0, row_digest(doc_id, source, lang, n_chars, text),
                              row_digest(doc_id, source, lang, n_chars, seen), doc_id))
    ordered = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    grown = {s: plain_tree([leaf for _, _, leaf, _, _ in sorted(trees[s], key=lambda t: t[:3])], 3) for s in ordered}
    root, tops = plain_tree([grown[s][0] for s in ordered], 3)
    want = []
    for source, top in zip(ordered, tops):
        for (_, _, leaf, seen, doc_id), proof in zip(sorted(trees[source], key=lambda t: t[:3]), grown[source][1]):
            folded = seen
            for before, after in proof + top:
                folded = digest(before, folded, after)
            want.append((doc_id, leaf, grown[source][0], root, digest(*[b + a for b, a in proof + top]), folded, folded == root))
    got = [tuple(row) for row in document_manifest(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {row[-1] for row in got} == {True, False}


@pytest.mark.parametrize("arity", [2, 4])
@pytest.mark.parametrize("rows", [0, 1, 2, 17])
def test_manifest_of_other_shapes(spark, arity, rows):
    table = spark.range(rows).select("id", F.lit("g").alias("group"))
    got = merkle.manifest(table, F.sha2(F.col("id").cast("string"), 256), "group", "id", ["id"], arity).orderBy("id").collect()
    assert len(got) == rows
    if rows:
        root, proofs = plain_tree([digest(str(i)) for i in range(rows)], arity)
        assert {row.subroot for row in got} == {root} == {row.root for row in got}
        assert [[(level.before.hex(), level.after.hex()) for level in row.proof] for row in got] == proofs


def made_up_vectors(seed, n=400, width=64):
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 0.2) for _ in range(width)] for _ in range(6)]
    rows = [[c + pick.gauss(0, 0.05) for c in pick.choice(centres)] for _ in range(n)]
    rows[n // 2:n * 3 // 4] = [rows[3]] * (n // 4)  # many copies of one vector
    return rows


@pytest.fixture(scope="module")
def embeddings(spark, tmp_path_factory):
    odd = [None, [], [0.5], [None] * 64, [float("nan")] + [0.0] * 63, [float("inf")] + [0.0] * 63, [1.0] * 65]
    vectors = made_up_vectors(1) + odd
    rows = [(i, v, 1, "x", i) for i, v in enumerate(vectors)] + [(50, vectors[8], 1, "x", 1), (None, vectors[9], 1, "x", 1)]
    folder = tmp_path_factory.mktemp("embeddings")
    table = spark.createDataFrame(rows, EMBEDDING)
    table.repartition(3).write.parquet(str(folder / "embeddings.parquet"))
    return str(folder), [(r.vec_id, r.embedding) for r in table.collect()]


def whole(vector, scale):
    if vector is None or any(x is None or x != x or abs(x) == float("inf") for x in vector):
        return None
    return [int(x * scale // 1) for x in vector]


def test_clusters_equal_plain_k_means(spark, embeddings):
    folder, rows = embeddings
    kept = [(i, whole(v, 1024)) for i, v in rows if v is not None and len(v) == 64 and whole(v, 1024)]
    order = sorted(kept, key=lambda r: (r[0] is None, digest(f"3:{r[0]}"), r[1]))
    centroids = [v for _, v in order[:8]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(10):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k])] if members[k] else c
                     for k, c in enumerate(centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    sums = defaultdict(int)
    for _, distance, k in found:
        sums[k] += distance
    want = [(i, k, d, sums[k], sum(sums.values()), digest(",".join(map(str, centroids[k])))) for i, d, k in found]
    assert sorted(map(tuple, embedding_clusters(spark, folder).collect()), key=str) == sorted(want, key=str)


def plain_products(rows, k, every):
    want = []
    for a, (query, q) in enumerate(rows):
        if query is None or query % every:
            continue
        others = [(-sum(x * y for x, y in zip(q, v)), i is None, i or 0, i) for b, (i, v) in enumerate(rows) if a != b]
        want += [(query, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(others)[:k], 1)]
    return sorted(want, key=str)


def test_products_equal_brute_force(spark, embeddings):
    folder, rows = embeddings
    kept = [(i, whole(v, 256)) for i, v in rows if whole(v, 256) is not None]
    assert sorted(map(tuple, nearest_embeddings(spark, folder).collect()), key=str) == plain_products(kept, 5, 50)


@pytest.mark.parametrize("scale", [1, 10_000, 10 ** 8])
def test_products_of_vectors_of_unequal_lengths(spark, scale):
    pick = random.Random(scale)
    rows = [(i, [int(pick.gauss(0, 1) * pick.choice([1, scale])) for _ in range(3)]) for i in range(300)]
    rows = [(i, [max(-LIMIT, min(LIMIT, x)) for x in v]) for i, v in rows]
    found = highest_products(spark.createDataFrame(rows, "id long, v array<int>"), F.col("id") % 3 == 0, 4)
    assert sorted(map(tuple, found.collect()), key=str) == plain_products(rows, 4, 3)


def test_tables_without_vectors(spark):
    none = whole_vectors(spark.createDataFrame([(1, None, 1, "x", 1)], EMBEDDING), "vec_id", "embedding", 256)
    assert highest_products(none, F.col("id") == 1, 5).collect() == []
    assert clustering.cluster(none, [], 10)[0].collect() == []
    one = spark.createDataFrame([(1, [2, 3])], "id long, v array<int>")
    assert highest_products(one, F.col("id") == 1, 5).collect() == []


def test_components_are_rounded_down_and_bounded(spark):
    rows = spark.createDataFrame([(1, [-0.001, 0.999, 1e30, -1e30], 1, "x", 1)], EMBEDDING)
    assert whole_vectors(rows, "vec_id", "embedding", 256).first().v == [-1, 255, LIMIT, -LIMIT]
