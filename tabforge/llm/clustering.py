"""Exact k-means on whole-number vectors, with distances summed from dictionaries of subvectors.

Vectors are cut into blocks of a few dimensions, and every chunk of rows stores each block as a dictionary of
its distinct subvectors and one code a row, without loss. A round computes the distance from every distinct
subvector to every centroid once; a vector's distance is the sum of its codes' entries. Sums for the new
centroids come from how often each code fell to each cluster. Only centroids, and sums of their size, pass
through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.storage import saved
from tabforge.llm.vectors import matrix

BLOCK = 2
CHUNK_ROWS = 32_768  # so that codes fit 16 bits
_CHUNK = "ids array<bigint>, codes array<binary>, subvectors array<binary>"


def encode(vectors: DataFrame, width: int, block: int = BLOCK) -> DataFrame:
    """(id, v) as one row for every chunk of vectors: their ids, and codes and dictionary of each block."""
    def chunk(ids: list[pa.Array], parts: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(parts)
        codes, subvectors = [], []
        for start in range(0, width, block):
            distinct, code = np.unique(rows[:, start:start + block], axis=0, return_inverse=True)
            codes.append(code.astype(np.uint16).tobytes())
            subvectors.append(distinct.astype(np.int32).tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64())),
             pa.array([codes], pa.list_(pa.binary())), pa.array([subvectors], pa.list_(pa.binary()))],
            ["ids", "codes", "subvectors"])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held = [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                piece = batch.slice(start, CHUNK_ROWS)
                if held + piece.num_rows > CHUNK_ROWS:
                    yield chunk(ids, parts)
                    ids, parts, held = [], [], 0
                ids.append(piece.column(0))
                parts.append(matrix(piece.column(1), width))
                held += piece.num_rows
        if held:
            yield chunk(ids, parts)

    return vectors.select("id", "v").mapInArrow(chunks, _CHUNK)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield from batch.slice(i, 1).to_pylist()


def _decoded(row: dict, width: int, block: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Dimensions, codes and distinct subvectors of every block of a chunk."""
    for i, start in enumerate(range(0, width, block)):
        dims = slice(start, min(start + block, width))
        yield (dims, np.frombuffer(row["codes"][i], np.uint16),
               np.frombuffer(row["subvectors"][i], np.int32).reshape(-1, dims.stop - start).astype(np.int64))


def _nearest(row: dict, centroids: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid (the smaller number of equals) and squared distance of every vector of a chunk."""
    total = np.zeros((len(row["ids"]), len(centroids)), np.int64)
    for dims, codes, subvectors in _decoded(row, centroids.shape[1], block):
        partial = ((subvectors[:, None, :] - centroids[None, :, dims]) ** 2).sum(axis=2)
        total += partial[codes]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _cluster_sums(chunks: DataFrame, centroids: np.ndarray, block: int) -> DataFrame:
    """(cluster, sums): for every chunk and cluster, the sum of each component and, last, the number of vectors."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            cluster, _ = _nearest(row, centroids, block)
            k, width = centroids.shape
            found = np.zeros((k, width + 1), np.int64)
            found[:, width] = np.bincount(cluster, minlength=k)
            for dims, codes, subvectors in _decoded(row, width, block):
                fell = np.bincount(codes.astype(np.int64) * k + cluster, minlength=len(subvectors) * k)
                found[:, dims] = fell.reshape(-1, k).T @ subvectors
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(k), pa.int32()), pa.array(found.tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    return chunks.mapInArrow(sums, "cluster int, sums array<bigint>")


def _moved(chunks: DataFrame, centroids: np.ndarray, block: int) -> np.ndarray:
    """Centroids after one round: the mean of their vectors, rounded down; those without vectors stay."""
    totals = (_cluster_sums(chunks, centroids, block).select("cluster", F.posexplode("sums").alias("dim", "part"))
              .groupBy("cluster", "dim").agg(F.sum(F.col("part").cast("decimal(20,0)")).alias("total")).collect())
    sums = {(row["cluster"], row["dim"]): int(row["total"]) for row in totals}
    k, width = centroids.shape
    return np.array([[sums[c, d] // sums[c, width] for d in range(width)] if sums.get((c, width)) else centroids[c]
                     for c in range(k)], np.int64)


def cluster(vectors: DataFrame, start: list[list[int]], rounds: int, block: int = BLOCK) -> tuple[DataFrame, list[list[int]]]:
    """Assigns (id, v) to ``start`` centroids moved for ``rounds`` rounds; returns (id, cluster, distance) and those.

    Distances are squared and Euclidean; of equally near centroids the first is taken. All vectors have as
    many components as the centroids. Rounds end early once no centroid moves, since later ones change
    nothing. Without vectors the result has no rows.
    """
    if not start:
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), []
    centroids = np.array(start, np.int64)
    chunks = saved(encode(vectors, centroids.shape[1], block), "chunks")
    for _ in range(rounds):
        moved = _moved(chunks, centroids, block)
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            nearest, distance = _nearest(row, centroids, block)
            yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(nearest, pa.int32()),
                                              pa.array(distance, pa.int64())], ["id", "cluster", "distance"])

    return chunks.mapInArrow(assign, "id bigint, cluster int, distance bigint"), centroids.tolist()
