"""Document fingerprints by one-permutation MinHash.

All word shingles of a text are hashed once. The top bits of a hash choose one of BINS bins and each
bin keeps its smallest hash. An empty bin copies the first filled bin on a probing order of its own
(optimal densification), so that two texts agree in a bin as often as their shingle sets overlap.
Only the low BITS bits of each bin are stored; likeness corrects for their chance agreement.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.words import WHITE_SPACE, WordHasher, mix, shingle_sets

BINS = 512
BITS = 4
SHINGLE_WORDS = 5
ROWS_PER_RANGE = 5000
MOST_RANGES = 10_000
BLOCK_ROWS = 500


class Fingerprinter:
    """Fingerprints of texts as rows of BINS small numbers; a text without words has none."""

    def __init__(self, shingle_words: int = SHINGLE_WORDS):
        self.shingle_words = shingle_words
        self.hasher = WordHasher(WHITE_SPACE)
        # turn[i, j]: when the probing order of bin i comes to bin j.
        pairs = np.arange(BINS * BINS, dtype=np.uint64).reshape(BINS, BINS)
        self.turn = mix(pairs, 21).argsort(axis=1).argsort(axis=1).astype(np.uint16)

    def bins(self, texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """(values, filled): a row of bins for each text, and whether it had any words."""
        words, bounds = self.hasher.words(texts)
        values = np.zeros((len(texts), BINS), np.uint8)
        filled = np.diff(bounds) > 0
        shift = np.uint64(64 - int(math.log2(BINS)))
        for row, shingles in zip(values, shingle_sets(words, bounds, self.shingle_words)):
            if not len(shingles):
                continue
            ordered = np.sort(shingles)
            where = (ordered >> shift).astype(np.int64)
            first = np.flatnonzero(np.concatenate(([True], where[1:] != where[:-1])))
            full = where[first]
            row[full] = ordered[first] & np.uint64((1 << BITS) - 1)
            empty = np.ones(BINS, bool)
            empty[full] = False
            empty = np.flatnonzero(empty)
            row[empty] = row[full[self.turn[np.ix_(empty, full)].argmin(axis=1)]]
        return values, filled


def packed(values: np.ndarray, filled: np.ndarray) -> list[str]:
    """Fingerprints as lower-case hex, one digit a bin; '' for a text without words."""
    return [(row[0::2] << 4 | row[1::2]).tobytes().hex() if some else "" for row, some in zip(values, filled)]


def likeness(x: np.ndarray, y: np.ndarray, x_filled: np.ndarray, y_filled: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of shingle sets, 0 to 1; two texts without words are alike."""
    chance = 2.0 ** -BITS
    share = ((x == y).mean(axis=1) - chance) / (1 - chance)
    return np.where(x_filled & y_filled, np.clip(share, 0, 1), (x_filled == y_filled).astype(float))


def successive_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint every text and an edited copy, and compare it with the copy and the next text.

    The next document has the next larger id, after the largest the smallest (NULL ids come before
    all others; of rows with one id the smallest text counts). The copy replaces the last half of
    the code points, rounded down, by as many from the start of the next text. A NULL text is
    empty. Every input row gives one row, repeated rows equal ones.

    Whole texts are shuffled once, into ranges of ids; the first id of each range is also sent to
    the range before it, so each range is read alone, as a stream.
    """
    key = F.coalesce(F.col(id_column).cast("double"), F.lit(-math.inf))
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), key.alias("at"))
    ids = docs.select("at").where(F.col("at") > -math.inf)
    ranges = min(MOST_RANGES, max(1, ids.count() // ROWS_PER_RANGE))
    cuts = sorted(set(ids.approxQuantile("at", [i / ranges for i in range(ranges)], 0.1 / ranges)))
    lowest = docs.agg(F.min("at")).first()[0]
    starts = sorted({lowest, *cuts[1:]} - {None})
    if len(starts) > 1:
        docs = Bucketizer(splits=[-math.inf, *starts[1:], math.inf], inputCol="at", outputCol="range").transform(docs)
    else:
        docs = docs.withColumn("range", F.lit(0.0))
    before = (F.col("range") + len(starts) - 1) % max(1, len(starts))
    own = F.struct(F.col("range").alias("range"), F.lit(0).alias("ahead"))
    ahead = F.struct(before.alias("range"), F.lit(1).alias("ahead"))
    dealt = (docs.withColumn("to", F.explode(F.when(F.col("at").isin(starts), F.array(own, ahead)).otherwise(F.array(own))))
             .select("id", "text", "to.range", "to.ahead").repartition("range")
             .sortWithinPartitions("range", F.desc("ahead"), F.desc("id"), "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        printer = Fingerprinter(shingle_words)
        group = None        # range, ahead and id of the rows being read
        newest = following = ("", np.zeros(BINS, np.uint8), False)  # first row of that group; of the group after it
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                ids, texts, ranges_, aheads = (c.to_pylist() for c in block.columns)
                texts = [t or "" for t in texts]
                values, filled = printer.bins([t.encode() for t in texts])
                edited, others = [], []
                for i, (text, this) in enumerate(zip(texts, zip(ranges_, aheads, ids))):
                    if this != group:
                        following, newest, group = newest, (text, values[i], filled[i]), this
                    half = len(text) // 2
                    edited.append((text[:len(text) - half] + following[0][:half]).encode())
                    others.append(following[1:])
                changed, changed_filled = printer.bins(edited)
                near_next = likeness(values, np.array([o[0] for o in others]), filled, np.array([o[1] for o in others]))
                out = pa.RecordBatch.from_arrays([
                    block.column(0), pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([hashlib.sha256(e).hexdigest() for e in edited]),
                    pa.array(packed(values, filled)), pa.array(packed(changed, changed_filled)),
                    pa.array(likeness(values, changed, filled, changed_filled)), pa.array(near_next)],
                    ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
                yield out.filter(pa.array([not a for a in aheads], pa.bool_()))

    kind = dealt.schema["id"].dataType.simpleString()
    return dealt.mapInArrow(compare, f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                            "edited_fingerprint string, near_edited double, near_next double").withColumnRenamed("id", id_column)
