"""Exact search for the rows with the highest inner products, over a pivot-distance index.

A further component brings all vectors to one length, so the highest product belongs to the nearest vector.
Every vector is keyed by its nearest pivot and its distance from it, and rows sorted by that key form
shards of bounded size, cut into thin rings (annuli) around the pivots. By the triangle inequality, a ring's
distances from a pivot bound how near its vectors can be to a query. A query first searches the shard it lies in;
its k-th best product so far then decides which other shards it must visit, and which rings there. Rings are
taken in order of their bounds, and the search stops at the first that cannot improve any result.

Pivots come from a fixed number of rows and only steer the search: results are exact whatever they are.
A task holds one shard and streams queries past it, so many queries for one shard need no more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.storage import saved
from tabforge.llm.vectors import matrix

PIVOTS = 64
SHARD_ROWS = 1 << 18
MIN_SHARDS = 16  # so that small tables are searched in parallel too
RING_ROWS = 1024
QUERY_ROWS = 1024
NO_ID = np.iinfo(np.int64).max
NO_SCORE = -NO_ID
_FOUND = "row long, query long, hits array<struct<id: long, score: long>>, next array<int>"


class _Space:
    """Vectors, all brought to the length of the longest, and their distances from the pivots."""

    def __init__(self, pivots: np.ndarray, longest: float, highest: int):
        self.pivots, self.longest = pivots, longest
        self.lift = np.sqrt(np.maximum(longest - (pivots.astype(float) ** 2).sum(axis=1), 0))
        bound = highest ** 2 * max(pivots.shape[1], 1)
        self.exact = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64

    def distances(self, vectors: np.ndarray, lifted: bool) -> np.ndarray:
        """From every vector to every pivot. Queries aren't lifted: that leaves their order of results alone."""
        length = (vectors.astype(float) ** 2).sum(axis=1)
        lift = np.sqrt(np.maximum(self.longest - length, 0)) if lifted else np.zeros(len(vectors))
        product = vectors.astype(float) @ self.pivots.T.astype(float) + np.outer(lift, self.lift)
        return np.sqrt(np.maximum((length + lift ** 2)[:, None] + self.longest - 2 * product, 0))

    def highest_products(self, queries: np.ndarray, distances: np.ndarray, pivot: np.ndarray,
                         near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Upper bound of the product of each query with any vector of each ring, rounding errors included."""
        to_pivot = distances[:, pivot]
        gap = np.maximum(np.maximum(near - to_pivot, to_pivot - far), 0)
        total = (queries.astype(float) ** 2).sum(axis=1)[:, None] + self.longest
        return (total - gap ** 2) / 2 + total * 1e-6 + 1


class _Shard:
    """The vectors of one shard in order of pivot and distance, and their rings."""

    def __init__(self, space: _Space, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches)
        self.space = space
        self.row, self.id = rows["row"].to_numpy(), rows["id"].fill_null(NO_ID).to_numpy()
        self.vectors = np.concatenate([matrix(b.column("v"), space.pivots.shape[1]).astype(space.exact) for b in batches])
        pivot, distance = rows["pivot"].to_numpy(), rows["distance"].to_numpy()
        starts = np.flatnonzero(np.r_[True, pivot[1:] != pivot[:-1]])
        self.rings = [(a, min(a + RING_ROWS, end)) for start, end in zip(starts, np.r_[starts[1:], len(pivot)])
                      for a in range(start, end, RING_ROWS)]
        self.pivot = pivot[[a for a, _ in self.rings]]
        self.near = np.array([distance[a:b].min() for a, b in self.rings])
        self.far = np.array([distance[a:b].max() for a, b in self.rings])

    def search(self, row: np.ndarray, vectors: np.ndarray, distances: np.ndarray, least: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of each query's k best other rows here, those below ``least`` left out."""
        ids, scores = np.full((len(row), k), NO_ID), np.full((len(row), k), NO_SCORE)
        bounds = self.space.highest_products(vectors, distances, self.pivot, self.near, self.far)
        queries = vectors.astype(self.space.exact)
        for ring in np.argsort(-bounds.max(axis=0)):
            needed = np.maximum(scores[:, -1], least)
            active = np.flatnonzero(bounds[:, ring] >= needed)
            if not len(active):
                if bounds[:, ring].max() < needed.min():
                    break
                continue
            a, b = self.rings[ring]
            order = np.argsort(self.id[a:b], kind="stable") + a
            found = (queries[active] @ self.vectors[order].T).astype(np.int64)
            found[row[active, None] == self.row[order]] = NO_SCORE
            last, last_id = scores[active, -1:], ids[active, -1:]
            better = (found > last) | ((found == last) & (self.id[order] < last_id))
            hit = np.flatnonzero((better & (found >= least[active, None])).any(axis=1))
            if len(hit):
                top = np.argsort(-found[hit], axis=1, kind="stable")[:, :k]
                both = np.c_[scores[active[hit]], np.take_along_axis(found[hit], top, axis=1)]
                both_ids = np.c_[ids[active[hit]], self.id[order][top]]
                best = np.lexsort((both_ids, -both), axis=1)[:, :k]
                scores[active[hit]] = np.take_along_axis(both, best, axis=1)
                ids[active[hit]] = np.take_along_axis(both_ids, best, axis=1)
        return ids, scores


def highest_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query, rank, id, score): for each row of (id, v) that ``is_query`` picks, the k other rows with the highest
    inner products, equal ones by smaller id, NULL last.

    Shorter vectors count as if they ended in zeros. Rows with the same id are separate rows: each is searched for, and
    finds the others. A query among fewer than k others gets them all.
    """
    vectors = saved(vectors.select("id", "v", F.coalesce(is_query, F.lit(False)).alias("is_query")), "vectors")
    squares = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
    rows, width, longest, highest = vectors.agg(
        F.count("*"), F.max(F.size("v")), F.max(squares), F.max(F.array_max(F.transform("v", F.abs)))).first()
    sample = vectors.select("v").orderBy(F.xxhash64("id", "v")).limit(PIVOTS).collect()
    width = max(width or 0, 1)
    if not rows:
        return vectors.select(F.col("id").alias("query"), F.lit(0).alias("rank"), "id", F.col("id").alias("score"))
    pivots = np.unique([[*row.v, *[0] * (width - len(row.v))] for row in sample], axis=0).reshape(-1, width)
    space = _Space(pivots, float(longest), highest or 0)
    shards = max(MIN_SHARDS, -(-rows // SHARD_ROWS))
    index = _index(vectors, space, shards)
    rings = index.groupBy("shard", "pivot").agg(F.min("distance"), F.max("distance")).collect()
    queries = index.where("is_query").select("row", "id", "v", "shard")
    first = saved(_visit(index, queries.withColumn("least", F.lit(NO_SCORE)), space, k, shards, rings), "first_hits")
    ahead = first.select("row", F.explode("next").alias("shard"), F.when(
        F.size("hits") == k, F.element_at("hits", -1)["score"]).otherwise(NO_SCORE).alias("least"))
    rest = _visit(index, queries.drop("shard").join(ahead, "row"), space, k, shards)
    hits = first.unionByName(rest).select("row", "query", F.inline("hits"))
    best = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query", "rank", "id", "score")


def _index(vectors: DataFrame, space: _Space, shards: int) -> DataFrame:
    """Every vector with its nearest pivot, its distance from it, its shard and a row number."""
    width = space.pivots.shape[1]

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = space.distances(matrix(batch.column("v"), width), lifted=True)
            yield (batch.append_column("pivot", pa.array(distances.argmin(axis=1), pa.int32()))
                   .append_column("distance", pa.array(distances.min(axis=1))))

    keyed = vectors.mapInArrow(key, "id long, v array<int>, is_query boolean, pivot int, distance double")
    return saved(keyed.repartitionByRange(shards, "pivot", "distance", "id").withColumn("shard", F.spark_partition_id())
                 .withColumn("row", F.monotonically_increasing_id()), "pivot_index")


def _visit(index: DataFrame, queries: DataFrame, space: _Space, k: int, shards: int,
           rings: list | None = None) -> DataFrame:
    """Searches, for every (row, v, shard, least) of ``queries``, that shard for products of at least ``least``.

    Given the rings of all shards, it also names the other shards that may still improve the result.
    """
    width = space.pivots.shape[1]
    if rings is not None:
        shard, pivot = (np.array([r[i] for r in rings], np.int64) for i in (0, 1))
        near, far = (np.array([r[i] for r in rings], float) for i in (2, 3))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current, built = [], None, None
        for batch in batches:
            turns = np.flatnonzero(np.diff(batch["shard"].to_numpy() * 2 + batch["is_query"].to_numpy(zero_copy_only=False)))
            edges = [0, *(turns + 1), batch.num_rows]
            for part in (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a):
                if part["shard"][0].as_py() != current:
                    held, current, built = [], part["shard"][0].as_py(), None
                if not part["is_query"][0].as_py():
                    held.append(part)
                    continue
                if built is None:
                    built, held = _Shard(space, held), []
                for a in range(0, part.num_rows, QUERY_ROWS):
                    yield found(built, current, part.slice(a, QUERY_ROWS))

    def found(built: _Shard, current: int, part: pa.RecordBatch) -> pa.RecordBatch:
        vectors, least = matrix(part["v"], width), part["least"].to_numpy()
        distances = space.distances(vectors, lifted=False)
        ids, scores = built.search(part["row"].to_numpy(), vectors, distances, least, k)
        hits = [[{"id": None if i == NO_ID else i, "score": s} for i, s in zip(*pair) if s != NO_SCORE]
                for pair in zip(ids.tolist(), scores.tolist())]
        ahead = [None] * len(hits)
        if rings is not None:
            reach = space.highest_products(vectors, distances, pivot, near, far) >= scores[:, -1:]
            ahead = [np.unique(shard[r & (shard != current)]).tolist() for r in reach]
        return pa.RecordBatch.from_arrays(
            [part["row"], part["id"], pa.array(hits, pa.list_(pa.struct([("id", pa.int64()), ("score", pa.int64())]))),
             pa.array(ahead, pa.list_(pa.int32()))], ["row", "query", "hits", "next"])

    candidates = index.select("row", "id", "v", "shard", "pivot", "distance", F.lit(False).alias("is_query"),
                              F.lit(NO_SCORE).alias("least"))
    asked = queries.select("row", "id", "v", "shard", F.lit(0).alias("pivot"), F.lit(0.0).alias("distance"),
                           F.lit(True).alias("is_query"), "least")
    return (candidates.unionByName(asked).repartition(2 * shards, "shard")
            .sortWithinPartitions("shard", "is_query", "pivot", "distance").mapInArrow(search, _FOUND))
