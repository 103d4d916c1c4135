"""Benchmark passages in documents, found by winnowing and measured word by word.

Words are hashed, and hashes of GRAM consecutive words are reduced to the smallest in every stretch of
SPAN words. A document and an item that share SPAN consecutive words therefore share such a minimum, so
a join on the minima misses none. Documents it finds are then compared on every run of SPAN words, and
neighbouring hits are merged into spans. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.storage import broadcast_if_small, saved
from tabforge.llm.url_filter import LOWER, UPPER

SPAN = 13
GRAM = 8
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _split_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def _shifted(array: Column, by: int) -> Column:
    return F.slice(array, by + 1, F.greatest(F.size(array) - by, F.lit(0)))


def _joined(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


def _with_runs(texts: DataFrame) -> DataFrame:
    """Adds n_words and run1, run2, run4, run8: hashes of the runs of so many words that start at each
    word (meaningless where the text ends before the run)."""
    texts = (texts.withColumn("words", _split_words(F.col("text"))).withColumn("n_words", F.size("words").cast("long"))
             .withColumn("run1", F.transform("words", lambda w: F.xxhash64(w))).drop("words"))
    for length in (1, 2, 4):
        half = F.col(f"run{length}")
        texts = texts.withColumn(f"run{2 * length}", F.zip_with(half, _shifted(half, length), _joined))
    return texts


def _run(length: int) -> Column:
    """Hashes of all whole runs of ``length`` words, put together from runs of 8, 4, 2 and 1."""
    at, found = 0, None
    for part in (8, 4, 2, 1):
        if length - at >= part:
            piece = _shifted(F.col(f"run{part}"), at)
            found = piece if found is None else F.zip_with(found, piece, _joined)
            at += part
    return F.slice(found, 1, F.greatest(F.col("n_words").cast("int") - length + 1, F.lit(0)))


def _with_minima(texts: DataFrame) -> DataFrame:
    """Adds minima: the distinct smallest GRAM-word hashes of all stretches of SPAN words."""
    grams = SPAN - GRAM + 1
    texts, covered = texts.withColumn("minima", F.col(f"run{GRAM}")), 1
    while covered < grams:
        step = min(covered, grams - covered)
        texts = texts.withColumn("minima", F.zip_with("minima", _shifted(F.col("minima"), step), lambda x, y: F.least(x, y)))
        covered += step
    whole = F.greatest(F.col("n_words").cast("int") - SPAN + 1, F.lit(0))
    return texts.withColumn("minima", F.array_distinct(F.slice("minima", 1, whole)))


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """How much of each document stands in benchmark items.

    A window is SPAN consecutive words of an item, or all words of a shorter one. Returns for each row
    of ``docs``: its id, n_words, n_hit (words inside any occurrence of a window), items (sorted ids,
    as strings, of the items with occurring windows) and contaminated: at least a twentieth of the
    words are hit. NULL texts have no words, items without words no windows. Repeated rows stay.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("id", "text"))
    items = saved(_with_minima(_with_runs(benchmark.select(F.col(item_column).cast("string").alias("item"),
                                                           F.col(item_text_column).alias("text")))).drop("text"), "items")
    lengths = sorted(r[0] for r in items.select(F.least("n_words", F.lit(SPAN))).distinct().collect() if r[0])
    short = [n for n in lengths if n < SPAN]

    def windows(texts: DataFrame, only: Column | None = None) -> Column:
        """(length, hash, position) of the runs of all window lengths."""
        def placed(n: int) -> Column:
            return F.transform(_run(n), lambda h, i: F.struct(F.lit(n).alias("length"), h.alias("hash"), i.alias("start")))

        runs = [placed(n) for n in lengths]
        if only is not None:
            runs = [F.when(only == n, run).otherwise(F.slice(run, 1, 0)) for n, run in zip(lengths, runs)]
        return F.explode(F.concat(*runs)).alias("window")

    if not lengths:
        found = docs.select("row").limit(0).select("row", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    else:
        item_windows = saved(items.select("item", windows(items, F.least("n_words", F.lit(SPAN))))
                             .select("item", "window.length", "window.hash").distinct(), "item-windows")
        seeds = items.select(F.explode("minima").alias("seed")).unionByName(
            item_windows.where(F.col("length") < SPAN).select(F.col("hash").alias("seed")))
        seeds = saved(seeds.distinct(), "item-seeds")
        own = F.concat("minima", *(_run(n) for n in short))
        touched = saved(_with_minima(_with_runs(docs)).select("row", F.explode(own).alias("seed"))
                        .join(broadcast_if_small(seeds), "seed", "left_semi").select("row").distinct(), "touched")
        near = _with_runs(docs.join(broadcast_if_small(touched), "row", "left_semi").select("row", "text"))
        hits = (near.select("row", windows(near)).select("row", "window.*")
                .join(broadcast_if_small(item_windows), ["length", "hash"]))
        spans = hits.groupBy("row").agg(
            F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
            F.array_sort(F.collect_set("item")).alias("items"))
        nothing = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("upto"))
        merged = F.aggregate("spans", nothing, lambda done, s: F.struct(
            (done["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["upto"]))).cast("long").alias("hit"),
            F.greatest(done["upto"], s["end"]).cast("long").alias("upto")))
        found = saved(spans.select("row", merged["hit"].alias("n_hit"), "items"), "hits")

    counted = docs.select("id", "row", F.coalesce(F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")),
                                                  F.lit(0)).cast("long").alias("n_words"))
    hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (counted.join(broadcast_if_small(found), "row", "left")
            .select(F.col("id").alias(id_column), "n_words", hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated")))
