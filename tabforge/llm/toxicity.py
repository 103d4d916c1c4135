"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A text's features are its distinct words, pairs of neighbouring words and pairs with one word between,
hashed to FEATURES coordinates. Training steps through a bounded sample of labelled texts with a
learning rate per coordinate; the L1 penalty leaves few weights, which every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.words import NOT_ALPHANUMERIC, WordHasher, mix

FEATURES = 1 << 20
SAMPLE_DOCUMENTS = 10_000
EPOCHS = 4
RATE, RATE_OFFSET, L1, L2 = 1.0, 1.0, 25.0, 0.0
THRESHOLD = 0.7
BLOCK_ROWS = 500


class Features:
    """Feature numbers of texts."""

    def __init__(self) -> None:
        self.hasher = WordHasher(NOT_ALPHANUMERIC)

    def of(self, texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """(owner, feature) for every word, pair and skipping pair, repeats included."""
        words, bounds = self.hasher.words(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        owners, features = [owner], [mix(words, 31)]
        for gap in (1, 2):
            within = owner[gap:] == owner[:-gap]
            owners.append(owner[gap:][within])
            features.append(mix(mix(words[:-gap], 40 + gap) + words[gap:], 31)[within])
        return np.concatenate(owners), (np.concatenate(features) >> np.uint64(44)).astype(np.int32)


@dataclass
class ToxicityModel:
    features: np.ndarray     # coordinates with a weight
    weights: np.ndarray
    bias: float


def fit(samples: Sequence[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 5) -> ToxicityModel:
    """FTRL-proximal over the samples' feature lists, in a new random order each epoch. Both labels
    weigh the same in total, however rare label 1 is."""
    z, squares = np.zeros(FEATURES), np.zeros(FEATURES)
    bias_z = bias_squares = 0.0

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((RATE_OFFSET + np.sqrt(squares[at])) / RATE + L2)

    positive = max(1, int((labels > 0).sum()))
    importance = np.where(labels > 0, max(1.0, (len(labels) - positive) / positive), 1.0)

    def bias():
        return -bias_z / ((RATE_OFFSET + bias_squares ** 0.5) / RATE)

    turns = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in turns.permutation(len(samples)):
            at = samples[i]
            w, b = weights(at), bias()
            error = (1 / (1 + np.exp(-np.clip(w.sum() + b, -30, 30))) - labels[i]) * importance[i]
            grown = squares[at] + error * error
            z[at] += error - (np.sqrt(grown) - np.sqrt(squares[at])) / RATE * w
            squares[at] = grown
            bias_z += error - ((bias_squares + error * error) ** 0.5 - bias_squares ** 0.5) / RATE * b
            bias_squares += error * error
    every = weights(np.arange(FEATURES))
    used = np.flatnonzero(every)
    return ToxicityModel(used.astype(np.int32), every[used], float(bias()))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from at most ``sample_documents`` labelled texts, picked by a hash of their ids.

    Labels are 0 or 1; rows without a label or id are left out. Without labelled rows the model
    scores every text 0.5.
    """
    picked = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_documents))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Features()
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                owner, found = finder.of(block.column(2).cast(pa.binary()).to_pylist())
                pairs = np.unique(owner.astype(np.int64) << 20 | found)
                ends = np.searchsorted(pairs >> 20, np.arange(block.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [block.column(0), block.column(1), pa.ListArray.from_arrays(ends, (pairs & (FEATURES - 1)).astype(np.int32))],
                    ["id", "label", "features"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(picked), "id")
    kinds = [rows.schema[c].dataType.simpleString() for c in ("id", "label")]
    sample = (rows.select("id", "label", "text")
              .mapInArrow(features, f"id {kinds[0]}, label {kinds[1]}, features array<int>")
              .dropDuplicates(["id"]).toArrow().sort_by("id"))
    lists = sample["features"].combine_chunks()
    values, ends = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
    return fit([values[a:b] for a, b in zip(ends[:-1].astype(int), ends[1:].astype(int))],
               sample["label"].to_numpy().astype(float))


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with toxicity, the probability of label 1 from the whole text. A NULL or empty text
    gets the score of a text without features. Rows and other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("toxicity")
    at = kept.columns.index(text_column)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, finder = shared.value, Features()
        weights = np.zeros(FEATURES, np.float32)
        weights[model.features] = model.weights
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                owner, found = finder.of(block.column(at).cast(pa.binary()).to_pylist())
                used = np.flatnonzero(weights[found])
                pairs = np.unique(owner[used].astype(np.int64) << 20 | found[used])
                total = model.bias + np.bincount(pairs >> 20, weights[pairs & (FEATURES - 1)], block.num_rows)
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))],
                                                 [*block.schema.names, "toxicity"])

    return kept.mapInArrow(judge, T.StructType([*kept.schema.fields, T.StructField("toxicity", T.DoubleType())]))
