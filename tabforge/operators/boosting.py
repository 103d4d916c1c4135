"""Boosted classification trees for many settings and folds in one job.

Boosting takes thousands of steps that each need the last one's result, too many for a pass over the cluster
each. So rows are dealt into blocks of bounded size, and each block grows its own trees: every row is scored by
the model of its own block, which learned from the block's other rows. A table that fits one block gives
ordinary boosted trees; a larger one gives more blocks, not longer tasks. All settings and folds of a
block run side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 50_000
BINS = 32
L2 = 1.0
MIN_WEIGHT = 1.0  # least summed curvature on each side of a split


def _codes(x: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Values as bins between quantiles of the ``known`` rows; gaps have the last bin to themselves."""
    codes = np.full(x.shape, BINS - 1)
    for i, column in enumerate(x.T):
        seen = column[known & ~np.isnan(column)]
        if len(seen):
            edges = np.unique(np.quantile(seen, np.linspace(0, 1, BINS - 1)[1:-1], method="lower"))
            codes[:, i] = np.where(np.isnan(column), BINS - 1, np.searchsorted(edges, column))
    return codes


def by_column(codes: np.ndarray) -> np.ndarray:
    """Binned rows as one compact line for each column."""
    return np.ascontiguousarray(codes.T, np.uint8)


def _best_splits(cells: list[np.ndarray], node: np.ndarray, nodes: int, weights: tuple) -> tuple[np.ndarray, ...]:
    """For each node: which of the columns ``cells`` is best to split, the last bin that goes left, and the worth."""
    first, left = node * BINS, np.empty((2, nodes, len(cells), BINS))
    for i, cell in enumerate(cells):
        at = first + cell
        for part, weight in zip(left, weights):
            part[:, i] = np.bincount(at, weight, nodes * BINS).reshape(-1, BINS)
    left = left.cumsum(axis=3)
    (g, h), (all_g, all_h) = left[..., :-1], left[..., -1:]
    gain = g ** 2 / (h + L2) + (all_g - g) ** 2 / (all_h - h + L2) - all_g ** 2 / (all_h + L2)
    gain = np.where((h >= MIN_WEIGHT) & (all_h - h >= MIN_WEIGHT), gain, 0).reshape(nodes, -1)
    best = gain.argmax(axis=1)
    return best // (BINS - 1), best % (BINS - 1), gain[np.arange(nodes), best]


def _grow(codes: np.ndarray, slope: np.ndarray, curve: np.ndarray, rows: np.ndarray, columns: np.ndarray,
          depth: int) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """One tree from the chosen rows and columns: the leaf that every row falls into, the leaves' values, and the splits.

    ``codes`` has a line for each column. Splits stand level by level: a row goes right where its code in ``column`` is
    above ``cut``; ``gain`` is what the split was worth. Rows of a node without a useful split are not looked at again.
    """
    n, flat = codes.shape[1], codes.ravel()
    splits = {"column": np.zeros((1 << depth) - 1, np.int64), "cut": np.full((1 << depth) - 1, BINS),
              "gain": np.zeros((1 << depth) - 1)}
    leaf, weights = np.zeros(n, np.int64), (slope[rows], curve[rows])
    cells, seen_weights, seen = [codes[c][rows] for c in columns], weights, rows
    open_rows, node, place = np.arange(n), np.zeros(n, np.int64), np.zeros(1, np.int64)  # place: of each node in its level
    for level in range(depth):
        best, cut, worth = _best_splits(cells, node[seen], len(place), seen_weights)
        useful = worth > 1e-9
        if not useful.all():
            stays = useful[node[open_rows]]
            gone = open_rows[np.flatnonzero(~stays)]
            leaf[gone] = place[node[gone]] << (depth - level)
            open_rows, kept = open_rows[np.flatnonzero(stays)], np.flatnonzero(useful[node[seen]])
            seen, cells, seen_weights = seen[kept], [cell[kept] for cell in cells], tuple(w[kept] for w in seen_weights)
            node[open_rows] = (useful.cumsum() - 1)[node[open_rows]]
            place, best, cut, worth = place[useful], best[useful], cut[useful], worth[useful]
        if not len(place):
            break
        at, column = (1 << level) - 1 + place, columns[best]
        splits["column"][at], splits["cut"][at], splits["gain"][at] = column, cut, worth
        here = node[open_rows]
        node[open_rows] = 2 * here + (flat[(column * n)[here] + open_rows] > cut[here])
        place = (2 * place[:, None] + [0, 1]).ravel()
    else:
        leaf[open_rows] = place[node[open_rows]]
    sums = [np.bincount(leaf[rows], weight, 1 << depth) for weight in weights]
    return leaf, -sums[0] / (sums[1] + L2), splits


def boosted_margins(x: np.ndarray, y: np.ndarray, known: np.ndarray, setting: dict, seed: int) -> np.ndarray:
    """Log-odds of label 1 for every row, from boosted trees on the ``known`` rows. Both labels weigh the same
    in total. With one label only, all rows get the same even odds."""
    ones, zeros = (y[known] == 1).sum(), (y[known] == 0).sum()
    margin = np.zeros(len(x))
    if not ones or not zeros:
        return margin
    codes, weight = by_column(_codes(x, known)), np.where(y == 1, max(1, zeros / ones), max(1, ones / zeros))
    pick, rows = np.random.default_rng(seed), np.flatnonzero(known)
    for _ in range(setting["n_estimators"]):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = weight * (chance - y), weight * chance * (1 - chance)
        taken = rows[np.flatnonzero(pick.random(len(rows)) < setting["subsample"])]
        columns = np.sort(pick.permutation(x.shape[1])[:max(1, round(setting["colsample_bytree"] * x.shape[1]))])
        leaf, value, _ = _grow(codes, slope, curve, taken, columns, setting["max_depth"])
        margin += setting["learning_rate"] * value[leaf]
    return margin


def held_out_scores(rows: DataFrame, features: list[str], settings: list[dict], seed: int = 42) -> DataFrame:
    """(part, number, fold, key, label, probability): for each setting, every row scored by trees that did not see its fold.

    ``rows`` has part, key, label, fold and the features. Each part is a table of its own. Rows with fold -1 are learned
    from in all fits and never scored; rows without a label are only scored. A setting holds its number,
    max_depth, learning_rate, n_estimators, subsample and colsample_bytree. Gaps in features are kept apart from all
    values.
    """
    x = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(float("nan"))) for f in features])
    sizes = rows.groupBy("part", "fold").count().collect()
    folds = sorted({r["fold"] for r in sizes if r["fold"] >= 0})
    largest = max([sum(r["count"] for r in sizes if r["part"] == part) for part in {r["part"] for r in sizes}], default=0)
    blocks = -(-largest // BLOCK_ROWS) or 1
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    lanes = min(max(1, len(folds) * len(settings)), -(-8 * parallel // blocks))  # side by side until all cores are busy

    def score(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        order = table.sort_by("key")  # whatever order the rows came in
        x = np.array(order["x"].to_pylist(), float).reshape(len(order), -1)
        y, fold = order["label"].cast(pa.float64()).fill_null(float("nan")).to_numpy(), order["fold"].to_numpy()
        for i, (setting, out) in enumerate((s, f) for s in settings for f in folds):
            asked = fold == out
            if i % lanes != key[2].as_py() or not asked.any():
                continue
            margin = boosted_margins(x, np.nan_to_num(y), ~asked & ~np.isnan(y), setting, seed + i)
            kept = order.filter(pa.array(asked))
            yield from pa.table({
                "part": kept["part"], "number": pa.array([setting["number"]] * len(kept), pa.int32()), "fold": kept["fold"],
                "key": kept["key"], "label": kept["label"], "probability": 1 / (1 + np.exp(-margin[asked]))}).to_batches()

    block = F.pmod(F.xxhash64("key"), F.lit(blocks))
    lane = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
    dealt = rows.select("part", F.col("key").cast("long"), F.col("label").cast("int"), F.col("fold").cast("int"),
                        x.alias("x"), block.alias("block"), lane.alias("lane"))
    kind = rows.schema["part"].dataType.simpleString()
    return dealt.repartition(blocks * lanes, "part", "block", "lane").groupBy("part", "block", "lane").applyInArrow(
        score, f"part {kind}, number int, fold int, key long, label int, probability double")
