"""Language identification by cross-parsing.

For each language a suffix automaton is built over a sample of labelled text. A document is cut, from
left to right, into the longest phrases that occur in that sample; the language that needs the fewest
phrases, weighted by the cost of pointing into its sample, wins. Only letters count: everything else
is one break between words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE_DOCUMENTS = 64
SAMPLE_CHARS = 512
MOST_LETTERS = 126
SEGMENT = 2048
BLOCK_CHARS = 1 << 21
UNDETERMINED = "und"


def suffix_automaton(codes: list[int], letters: int) -> np.ndarray:
    """Transitions (state x code) of the automaton of all substrings; state 0 is the start, 0 means none."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in following[p]:
            following[p][c] = new
            p = link[p]
        if p >= 0:
            q = following[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(following)
                following.append(dict(following[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and following[p].get(c) == q:
                    following[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.zeros((len(following), letters), np.int32)
    for state, out in enumerate(following):
        for c, to in out.items():
            table[state, c] = to
    return table


@dataclass
class LanguageModel:
    languages: list[str]
    classes: np.ndarray      # code point -> code: 0 for no letter, 1 for letters unseen in training
    steps: np.ndarray        # all automata in one table, flattened; entries are offsets of a state's row
    starts: np.ndarray       # offset of each language's start state
    cost: np.ndarray         # bits to point into each language's sample

    def codes(self, text: str) -> np.ndarray:
        """Letters as codes with single breaks between words."""
        found = self.classes[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
        letter = found > 0
        return found[letter | np.concatenate(([False], letter[:-1]))]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases needed for each text in each language. Texts are parsed side by side, long ones in
        segments of SEGMENT letters."""
        owner = np.repeat(np.arange(len(texts)), [-(-len(t) // SEGMENT) for t in texts])
        parts = [t[i:i + SEGMENT] for t in texts for i in range(0, len(t), SEGMENT)]
        total = np.zeros((len(texts), len(self.languages)), np.int64)
        if not parts:
            return total
        lengths = np.array([len(p) for p in parts])
        order = np.argsort(-lengths, kind="stable")
        grid = np.zeros((lengths.max(), len(parts)), np.uint8)
        for column, part in enumerate(order):
            grid[:lengths[part], column] = parts[part]
        active = len(parts) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), side="right")
        first = self.steps[self.starts[:, None] + np.arange(len(self.classes_seen))]
        first = np.where(first == 0, self.starts[:, None], first)
        state = np.repeat(self.starts[:, None], len(parts), axis=1)
        count = np.ones(state.shape, np.int32)
        for row, n in zip(grid, active.tolist()):
            c = row[:n]
            to = self.steps[state[:, :n] + c]
            stuck = to == 0
            count[:, :n] += stuck
            state[:, :n] = np.where(stuck, first[:, c], to)
        np.add.at(total, owner[order], count.T)
        return total

    @property
    def classes_seen(self) -> range:
        return range(int(self.classes.max()) + 1)


def train(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang",
          sample_documents: int = SAMPLE_DOCUMENTS, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn from up to ``sample_documents`` labelled rows per language, ``sample_chars`` of each.

    The sample is bounded on purpose. Rows are picked by a hash of the id, and so is where in its text
    a row is read, so that openings which many texts share do not fill the sample. Rows without a label, id or
    text are left out. A language whose sample has no letters is not learned.
    """
    rows = labelled.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
    turn = Window.partitionBy(label_column).orderBy(F.xxhash64(id_column), id_column)
    picked = (rows.select(id_column, label_column).withColumn("turn", F.row_number().over(turn))
              .where(F.col("turn") <= sample_documents).select(id_column).distinct().toPandas()[id_column].tolist())
    places = F.greatest(F.length(text_column) - sample_chars, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64(F.lit("start"), id_column), places) + 1).cast("int")
    sample = (rows.where(F.col(id_column).isin(picked))
              .select(label_column, F.col(text_column).substr(start, F.lit(sample_chars)).alias("text")).toPandas())
    texts = {lang: " ".join(sorted(group)).lower() for lang, group in sample.groupby(label_column)["text"]}
    texts = {lang: text for lang, text in sorted(texts.items()) if any(map(str.isalpha, text))}
    seen: dict[str, int] = {}
    for text in texts.values():
        for c in text:
            if c.isalpha():
                seen[c] = seen.get(c, 0) + 1
    classes = np.array([chr(i).isalpha() for i in range(0x110000)], np.uint8)
    known = sorted(seen, key=lambda c: (-seen[c], c))[:MOST_LETTERS]
    for code, letter in enumerate(known, 2):
        classes[ord(letter)] = code
    letters = len(known) + 2
    model = LanguageModel(list(texts), classes, np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0))
    tables, starts, cost, offset = [], [], [], 0
    for text in texts.values():
        codes = model.codes(text).tolist()
        table = suffix_automaton(codes, letters)
        tables.append(np.where(table > 0, table * letters + offset, 0).ravel())
        starts.append(offset)
        cost.append(math.log2(len(codes) + 1))
        offset += table.size
    if tables:
        model.steps, model.starts, model.cost = np.concatenate(tables).astype(np.int32), np.array(starts), np.array(cost)
    return model


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score and phrase_letters.

    score is how far the best language is ahead of the next, 0 to 1 (1 if only one is known);
    phrase_letters is the mean length of the best language's phrases: text of a known language has
    long ones. A NULL text, or one without letters, is 'und' with score 0, as is every text if no
    language was learned. Ties go to the first language by name. Rows and other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ("lang_pred", "score", "phrase_letters")
    kept = docs.drop(*added)
    at = kept.columns.index(text_column)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column(at).to_pylist()
            start = 0
            while start < len(texts):
                codes, size = [], 0
                while start + len(codes) < len(texts) and size < BLOCK_CHARS:
                    codes.append(model.codes(texts[start + len(codes)] or ""))
                    size += len(codes[-1]) + 1
                part = batch.slice(start, len(codes))
                start += len(codes)
                letters = np.array([int((c > 0).sum()) for c in codes])
                if model.languages:
                    phrases = model.phrases(codes)
                    bits = phrases * model.cost
                    best = bits.argmin(axis=1)
                    order = np.sort(bits, axis=1)
                    ahead = 1 - order[:, 0] / np.maximum(order[:, 1], 1e-9) if len(model.languages) > 1 else np.ones(len(codes))
                    length = letters / np.maximum(phrases[np.arange(len(codes)), best], 1)
                some = (letters > 0) & bool(model.languages)
                names = [model.languages[best[i]] if ok else UNDETERMINED for i, ok in enumerate(some)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(np.where(some, ahead if some.any() else 0.0, 0.0)),
                     pa.array(np.where(some, length if some.any() else 0.0, 0.0))], [*part.schema.names, *added])

    kinds = (T.StringType(), T.DoubleType(), T.DoubleType())
    schema = T.StructType([*kept.schema.fields, *(T.StructField(n, k) for n, k in zip(added, kinds))])
    return kept.mapInArrow(judge, schema)
