"""Boosted trees as a pipeline stage whose fit is one job, however many rounds it has.

Every round needs the last one's result, and a pass over the cluster for each level of each tree takes far longer
than the work in it. So training rows are dealt at random into blocks of bounded size, and each block grows all its
trees in one task. A row is scored by one block's trees, picked by the row's features alone: equal rows get equal
scores in any batch or stream. A table that fits one block gives ordinary boosted trees; a larger one gives more
blocks, not longer tasks.
"""

from __future__ import annotations

import base64
import io
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .boosting import BINS, _grow, by_column

BLOCK_ROWS = 100_000
EDGES = BINS - 2  # the last two codes are for values above all edges and for gaps
KINDS = {"edges": np.float64, "start": np.float64, "column": np.int16, "cut": np.int8, "gain": np.float32, "value": np.float32}


def _edges(column: np.ndarray) -> np.ndarray:
    """Quantiles from the smallest value on, without repeats; infinity fills what is left."""
    seen = column[~np.isnan(column)]
    found = np.unique(np.quantile(seen, np.arange(EDGES) / EDGES, method="lower")) if len(seen) else seen
    return np.concatenate((found, np.full(EDGES - len(found), np.inf)))


def _coded(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    codes = np.empty(x.shape, np.int64, order="F")
    for i, column in enumerate(x.T):
        codes[:, i] = np.where(np.isnan(column), BINS - 1, np.searchsorted(edges[i], column))
    return codes


def binned(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every column's edges, and the rows' codes between them."""
    edges = np.array([_edges(column) for column in x.T]).reshape(-1, EDGES)
    return edges, _coded(x, edges)


def _leaves(codes: np.ndarray, column: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The leaf of one tree that every row falls into."""
    leaf, rows = np.zeros(len(codes), np.int64), np.arange(len(codes))
    for level in range(len(cut).bit_length()):
        node = (1 << level) - 1 + leaf
        leaf = 2 * leaf + (codes[rows, column[node]] > cut[node])
    return leaf


def grow_trees(x: np.ndarray, y: np.ndarray, weight: np.ndarray, classes: bool, rounds: int, depth: int, step: float,
               subsample: float, feature_share: float, seed: int) -> dict[str, np.ndarray]:
    """Trees that lower the log loss of labels 0 and 1, or the squared error of numbers."""
    edges, codes = binned(x)
    codes, kept = by_column(codes), max(1, round(feature_share * x.shape[1]))
    start = float(np.average(y, weights=weight)) if weight.sum() > 0 else 0.0
    if classes:
        start = math.log(max(start, 1e-6) / max(1 - start, 1e-6))
    margin, pick, trees = np.full(len(y), start), np.random.default_rng(seed), []
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-margin)) if classes else margin
        curve = weight * guess * (1 - guess) if classes else weight
        taken = np.flatnonzero(pick.random(len(y)) < subsample)
        columns = np.sort(pick.permutation(x.shape[1])[:kept])
        leaf, value, splits = _grow(codes, weight * (guess - y), curve, taken, columns, depth)
        trees.append({**splits, "value": (step * value).astype(np.float32)})
        margin += trees[-1]["value"][leaf]
    return {"edges": edges, "start": np.array(start), **{k: np.array([t[k] for t in trees]) for k in trees[0]}}


def dealt(df: DataFrame, label: str, features: str, weight: str | None, block_rows: int) -> DataFrame:
    """Labelled rows as (x, y, w), dealt at random into one partition for each ``block_rows``."""
    known = df.where(F.col(label).isNotNull())
    return known.select(
        vector_to_array(features).alias("x"), F.col(label).cast("double").alias("y"),
        (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("w")
    ).repartition(max(1, -(-known.count() // block_rows))).sortWithinPartitions("y", "x", "w")


class BoostedTreesModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction`` and, for labels, the vector ``probability``. Without any training rows all odds are even."""

    trees = Param(Params._dummy(), "trees", "fitted trees of all blocks", typeConverter=TypeConverters.toString)
    features = Param(Params._dummy(), "features", "vector column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, trees: str = "", features: str = "features"):
        super().__init__()
        self._setDefault(trees="", features="features")
        self._set(**self._input_kwargs)

    def blocks(self) -> dict[str, np.ndarray]:
        with np.load(io.BytesIO(base64.b64decode(self.getOrDefault(self.trees)))) as packed:
            return dict(packed)

    def importances(self) -> np.ndarray:
        """Each feature's share of what all splits were worth."""
        found = self.blocks()
        width = found["edges"].shape[1] if found["edges"].ndim == 3 else 0
        gains = np.bincount(found["column"].ravel().astype(np.int64), found["gain"].ravel(), width)
        return gains / (gains.sum() or 1)

    def _margins(self, df: DataFrame, finish, kind: str) -> Column:
        """``finish`` applied to every row's start and its trees' values, one column a round."""
        found = self.blocks()
        blocks, shared = len(found["start"]), df.sparkSession.sparkContext.broadcast(found)
        x = vector_to_array(self.getOrDefault(self.features))

        @F.pandas_udf(kind)
        def margin(x: pd.Series, block: pd.Series) -> pd.Series:
            trees, out = shared.value, pd.Series([None] * len(x), dtype=object)
            for b, part in x.groupby(block.to_numpy()):
                codes = _coded(np.stack(part.to_numpy()), trees["edges"][b])
                steps = (value[_leaves(codes, column.astype(np.int64), cut)] for column, cut, value in
                         zip(trees["column"][b], trees["cut"][b], trees["value"][b]))
                out[part.index] = finish(np.full(len(part), float(trees["start"][b])), steps)
            return out

        return margin(x, F.pmod(F.xxhash64(x), F.lit(blocks)).cast("int")) if blocks else F.lit(None).cast(kind)

    @staticmethod
    def chance(total: np.ndarray) -> np.ndarray:
        """Probability of label 1 from the sum of a row's values."""
        return 1 / (1 + np.exp(-total))

    def _transform(self, df: DataFrame) -> DataFrame:
        link = self.chance

        def total(start: np.ndarray, steps: Iterator[np.ndarray]) -> np.ndarray:
            for step in steps:
                start += step
            return start

        def chances(start: np.ndarray, steps: Iterator[np.ndarray]) -> list[np.ndarray]:
            chance = link(total(start, steps))
            return list(np.column_stack((1 - chance, chance)))

        if not self.blocks()["classes"]:
            return df.withColumn("prediction", F.coalesce(self._margins(df, total, "double"), F.lit(0.0)))
        both = F.coalesce(self._margins(df, chances, "array<double>"), F.array(F.lit(0.5), F.lit(0.5)))
        return df.withColumn("probability", array_to_vector(both)).withColumn(
            "prediction", (vector_to_array("probability")[1] >= 0.5).cast("double"))

    def errors_by_round(self, df: DataFrame, label: str) -> list[float]:
        """Mean squared error on ``label`` after each round."""
        def curve(start: np.ndarray, steps: Iterator[np.ndarray]) -> list[np.ndarray]:
            return list(np.cumsum([start, *steps], axis=0)[1:].T)

        after = self._margins(df, curve, "array<double>")
        found = df.select(F.col(label).alias("y"), F.posexplode(after).alias("round", "guess")).groupBy("round").agg(
            F.avg((F.col("guess") - F.col("y")) ** 2).alias("error")).orderBy("round").collect()
        return [r["error"] for r in found]


class BoostedTrees(Estimator):
    """Fits :class:`BoostedTreesModel` on a vector of features; gaps in them are kept apart from all values."""

    grow, model = staticmethod(grow_trees), BoostedTreesModel

    def __init__(self, label: str, classes: bool, rounds: int, depth: int, step: float, subsample: float = 1.0,
                 feature_share: float = 1.0, weight: str | None = None, features: str = "features", seed: int = 42):
        super().__init__()
        self.label, self.weight, self.features, self.classes = label, weight, features, classes
        self.setting = {"rounds": rounds, "depth": depth, "step": step, "subsample": subsample,
                        "feature_share": feature_share, "seed": seed}

    def blocks(self, df: DataFrame) -> DataFrame:
        """Training rows dealt into one partition a block. Persist them to fit several settings on the same rows."""
        return dealt(df, self.label, self.features, self.weight, BLOCK_ROWS)

    def _fit(self, df: DataFrame) -> BoostedTreesModel:
        return self.fit_blocks(self.blocks(df))

    def fit_blocks(self, rows: DataFrame) -> BoostedTreesModel:
        """A model with trees of every block that :meth:`blocks` dealt."""
        classes, setting, grow = self.classes, self.setting, self.grow

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = [b for b in batches if b.num_rows]
            if batches:
                table = pa.Table.from_batches(batches).combine_chunks()
                x = table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
                trees = grow(x, table["y"].to_numpy(), table["w"].to_numpy(), classes, **setting)
                yield pa.RecordBatch.from_arrays([pa.array([trees[k].astype(t).tobytes()], pa.binary())
                                                  for k, t in KINDS.items()], list(KINDS))

        found = rows.mapInArrow(learn, ", ".join(f"{k} binary" for k in KINDS)).toArrow()
        shapes = {"edges": (-1, EDGES), "start": (), "value": (setting["rounds"], 1 << setting["depth"])}
        packed = io.BytesIO()
        np.savez_compressed(packed, classes=classes, **{
            k: np.array([np.frombuffer(b, t).reshape(shapes.get(k, (setting["rounds"], -1))) for b in found[k].to_pylist()])
            for k, t in KINDS.items()})
        return self.model(trees=base64.b64encode(packed.getvalue()).decode(), features=self.features)
