"""Binary text classification trained in epochs, on features that know word order.

A text's features are its tokens and its pairs of neighbouring tokens, hashed into a fixed number of slots. In each
epoch every partition goes through its own rows one by one, starting from the weights that all share; then the changes
of each slot are averaged over the partitions by how often they met it. Only these averages, SLOTS numbers at most,
reach Spark's driver, however many texts there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18
EPOCHS = 40
PATIENCE = 2
STEP = 3.0
PART_ROWS = 10_000  # averages over parts that saw only a few texts each learn too slowly


def order_features(tokens: Column) -> Column:
    """Distinct slots of the tokens and of their neighbouring pairs; slot 0, which every text has, is the constant."""
    def slot(*parts: Column) -> Column:
        return (F.pmod(F.xxhash64(*parts), F.lit(SLOTS - 1)) + 1).cast("int")

    pairs = F.zip_with(tokens, F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))),
                       lambda a, b: F.when(b.isNotNull(), slot(a, b)).otherwise(F.lit(0)))
    return F.array_distinct(F.concat(F.array(F.lit(0)), F.transform(tokens, lambda t: slot(t)), pairs))


def _chances(slots: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for texts whose slots stand one after another."""
    sums = np.bincount(np.repeat(np.arange(len(lengths)), lengths), weights[slots], len(lengths))
    return 1 / (1 + np.exp(-sums / np.sqrt(np.maximum(lengths, 1))))


def _epoch(rows: DataFrame, weights: np.ndarray, step: float) -> tuple[np.ndarray, list[float | None]]:
    """Weights after one more epoch, and the mean log loss of the given ones on training and validation rows."""
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        own, met = start.copy(), np.zeros(SLOTS)
        loss, count = np.zeros(2), np.zeros(2)
        for batch in batches:
            slots, lengths = batch["slots"].flatten().to_numpy(), np.diff(batch["slots"].offsets.to_numpy())
            label, valid = batch["label"].to_numpy(), batch["valid"].cast(pa.int8()).to_numpy()
            chance = np.clip(_chances(slots, lengths, start), 1e-15, 1 - 1e-15)
            loss += np.bincount(valid, -np.log(np.where(label == 1, chance, 1 - chance)), 2)
            count += np.bincount(valid, minlength=2)
            ends = np.cumsum(lengths)
            for i in np.flatnonzero(valid == 0):
                at = slots[ends[i] - lengths[i]:ends[i]]
                size = np.sqrt(len(at))
                own[at] += step / size * (label[i] - 1 / (1 + np.exp(-own[at].sum() / size)))
                met[at] += 1
        touched = np.flatnonzero(met)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate((touched, [-1, -2]))),
             pa.array(np.concatenate(((own - start)[touched] * met[touched], loss))),
             pa.array(np.concatenate((met[touched], count)))], ["slot", "total", "n"])

    sums = (rows.select("slots", "label", "valid").mapInArrow(learn, "slot long, total double, n double")
            .groupBy("slot").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").toArrow())
    shared.unpersist()
    slot, mean = sums["slot"].to_numpy(), sums["total"].to_numpy() / sums["n"].to_numpy()
    losses = {int(s): float(m) for s, m in zip(slot[slot < 0], mean[slot < 0])}
    after = weights.copy()
    after[slot[slot >= 0]] += mean[slot >= 0]
    return after, [losses.get(-1), losses.get(-2)]


def train_in_epochs(rows: DataFrame, epochs: int = EPOCHS, patience: int = PATIENCE,
                    step: float = STEP, part_rows: int = PART_ROWS) -> tuple[np.ndarray, list[tuple]]:
    """Weights of the epoch with the lowest validation loss, and (epoch, train_loss, valid_loss, is_best) for each.

    ``rows`` has slots, label (0 or 1) and valid (true: only measured, never learned from); it is read once an epoch,
    so pass a stored table, its rows in an order that has nothing to do with their labels. Training ends after
    ``patience`` epochs without a lower loss. Without validation rows the training loss decides; without any rows all
    texts get even odds. Small partitions are read together until they hold about ``part_rows`` rows.
    """
    rows = rows.coalesce(max(1, rows.count() // part_rows))
    weights, _ = _epoch(rows, np.zeros(SLOTS), step)
    best, lowest, curve = weights, np.inf, []
    for epoch in range(1, epochs + 1):
        after, (fitted, held_out) = _epoch(rows, weights, step / np.sqrt(epoch + 1))
        curve.append((epoch, fitted, held_out))
        loss = held_out if held_out is not None else fitted
        if loss is not None and loss < lowest:
            best, lowest, best_epoch = weights, loss, epoch
        elif loss is None or epoch - best_epoch >= patience:
            break
        weights = after
    return best, [(*row, lowest < np.inf and row[0] == best_epoch) for row in curve]


def positive_chance(spark, weights: np.ndarray):
    """A column function from slots to the probability of label 1."""
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def chance(slots: pd.Series) -> pd.Series:
        lengths = slots.map(len).to_numpy(np.int64)
        return pd.Series(_chances(np.concatenate([np.zeros(0, np.int64), *slots]).astype(np.int64), lengths, shared.value))

    return chance
