"""Text operators: cleaning, word vocabularies and encodings, subword normalisation, WordPiece
vocabulary learning and encoding, padding, coverage and gazetteer mentions.

Word-level work is native Spark (regular expressions, ``posexplode``, joins, grouped arrays).
Unicode normalisation and greedy subword matching are per-string Python helpers run in Arrow
batches (``pandas_udf``); vocabularies they need are small, size-checked and shipped as
broadcast variables.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ranking import ordered_positions
from ..session import work_dir

PAD, UNK, CLS, SEP, MASK = 0, 1, 2, 3, 4
# Reserved subword entries with ids 0 to 4, in id order.
SPECIAL_TOKENS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]"]
MAX_WORD_CHARS = 100
MAX_BROADCAST_VOCAB = 2_000_000


# ---------------------------------------------------------------- word level (native Spark)

def clean_text(col: Column) -> Column:
    """Lower-case (Unicode rules), then keep only a-z and Unicode white space."""
    return F.regexp_replace(F.lower(col), r"(?U)[^a-z\s]", "")


def space_words(col: Column) -> Column:
    """Non-empty pieces of a string split on U+0020 only."""
    return F.filter(F.split(col, " "), lambda w: w != "")


def word_vocabulary(docs: DataFrame, key: str, words: str, first_id: int = 2) -> DataFrame:
    """(word, word_id) numbered in order of first appearance, reading docs by ``key`` then words
    left to right.

    The first occurrence of each word is a partially aggregated ``min`` per word; the global
    numbering of those first occurrences uses distributed bucket ranking.
    """
    occ = docs.select(F.col(key).alias("__doc"), F.posexplode(words).alias("__pos", "word"))
    first = occ.groupBy("word").agg(F.min(F.struct("__doc", "__pos")).alias("__f")).select(
        "word", F.col("__f.__doc").alias("__doc"), F.col("__f.__pos").alias("__pos"))
    ranked = ordered_positions(first, "__doc", tiebreak="__pos", out="__rank")
    return ranked.select("word", (F.col("__rank") + first_id).cast("int").alias("word_id"))


def maybe_broadcast(df: DataFrame, limit: int = MAX_BROADCAST_VOCAB) -> DataFrame:
    """Broadcast hint only when the row count is within ``limit`` (checked, not assumed)."""
    return F.broadcast(df) if df.count() <= limit else df


def encode_with_vocab(docs: DataFrame, key: str, words: str, vocab: DataFrame,
                      length: int | None, unknown: int = UNK) -> DataFrame:
    """Per doc: (ids array of vocabulary ids, unknown count) in word order.

    ``length`` keeps only the first ``length`` words' ids (all are still checked for unknowns).
    Docs without words get an empty array.
    """
    occ = docs.select(F.col(key).alias("__doc"), F.posexplode(words).alias("__pos", "word"))
    vb = maybe_broadcast(vocab.select("word", "word_id"))
    joined = occ.join(vb, "word", "left")
    kept = F.when(F.col("__pos") < length, F.struct("__pos", F.coalesce("word_id", F.lit(unknown))
                                                    .alias("i"))) if length is not None else \
        F.struct("__pos", F.coalesce("word_id", F.lit(unknown)).alias("i"))
    per_doc = joined.groupBy("__doc").agg(
        F.array_sort(F.collect_list(kept)).alias("__s"),
        F.count_if(F.col("word_id").isNull()).alias("n_unknown"))
    per_doc = per_doc.select(F.col("__doc").alias(key),
                             F.transform("__s", lambda s: s["i"]).alias("ids"), "n_unknown")
    return docs.select(key).join(per_doc, key, "left").select(
        key, F.coalesce("ids", F.array().cast("array<int>")).alias("ids"),
        F.coalesce("n_unknown", F.lit(0)).alias("n_unknown"))


def pad_to(ids: Column, length: int, pad: int = PAD) -> Column:
    """First ``length`` ids, right-padded with ``pad`` to exactly ``length`` elements."""
    cut = F.slice(ids, 1, length)
    return F.concat(cut, F.array_repeat(F.lit(pad), F.lit(length) - F.size(cut)))


def mask_for(ids: Column, length: int) -> Column:
    cut = F.slice(ids, 1, length)
    return F.concat(F.array_repeat(F.lit(1), F.size(cut)),
                    F.array_repeat(F.lit(0), F.lit(length) - F.size(cut)))


# ------------------------------------------------------------- subword normalisation (Arrow)

# Code-point ranges treated as CJK ideographs (spaced out as single tokens).
CJK_RANGES = [(0x4E00, 0x9FFF), (0x3400, 0x4DBF), (0x20000, 0x2A6DF), (0x2A700, 0x2B73F),
              (0x2B740, 0x2B81F), (0x2B820, 0x2CEAF), (0xF900, 0xFAFF), (0x2F800, 0x2FA1F)]


def _is_cjk(cp: int) -> bool:
    return any(lo <= cp <= hi for lo, hi in CJK_RANGES)


def _is_punct(ch: str) -> bool:
    cp = ord(ch)
    if 33 <= cp <= 47 or 58 <= cp <= 64 or 91 <= cp <= 96 or 123 <= cp <= 126:
        return True
    return unicodedata.category(ch).startswith("P")


def _normalize_tokens_by_char(text: str | None) -> list[str]:
    """Plain implementation, one character at a time (used when ``regex`` is absent)."""
    if text is None:
        return []
    out = []
    for ch in text:
        cp = ord(ch)
        if ch in "\t\n\r":
            out.append(" ")
            continue
        if cp == 0 or cp == 0xFFFD or unicodedata.category(ch) in ("Cc", "Cf"):
            continue
        if _is_cjk(cp):
            out.append(f" {ch} ")
        else:
            out.append(ch)
    text = unicodedata.normalize("NFD", "".join(out))
    text = "".join(ch for ch in text if unicodedata.category(ch) != "Mn").lower()
    tokens = []
    for word in text.split():
        cur = []
        for ch in word:
            if _is_punct(ch):
                if cur:
                    tokens.append("".join(cur))
                    cur = []
                tokens.append(ch)
            else:
                cur.append(ch)
        if cur:
            tokens.append("".join(cur))
    return tokens


try:
    import regex as _re

    _CJK_CLASS = "".join(f"\\U{lo:08X}-\\U{hi:08X}" for lo, hi in CJK_RANGES)
    _PUNCT_CLASS = r"\p{P}\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E"
    _SPACES = _re.compile(r"[\t\n\r]")
    _DROP = _re.compile("[\x00\uFFFD\\p{Cc}\\p{Cf}]")
    _CJK = _re.compile(f"([{_CJK_CLASS}])")
    _MARKS = _re.compile(r"\p{Mn}")
    _TOKEN = _re.compile(f"[{_PUNCT_CLASS}]|[^{_PUNCT_CLASS}\\s]+")

    def normalize_tokens(text: str | None) -> list[str]:
        """Subword-tokenizer normalisation of one string into word and punctuation tokens:
        tab/newline/return to spaces, drop NUL, U+FFFD and Cc/Cf characters, space out CJK
        ideographs, NFD without combining marks, lower-case, split on white space and make
        every punctuation character its own token."""
        if text is None:
            return []
        t = _DROP.sub("", _SPACES.sub(" ", text))
        t = _MARKS.sub("", unicodedata.normalize("NFD", _CJK.sub(r" \1 ", t))).lower()
        out = []
        for word in t.split():
            out.extend(_TOKEN.findall(word))
        return out
except ImportError:
    normalize_tokens = _normalize_tokens_by_char


@F.pandas_udf(T.ArrayType(T.StringType()))
def normalized_tokens(texts: pd.Series) -> pd.Series:
    return texts.map(normalize_tokens)


# ----------------------------------------------------------------- WordPiece encoding (Arrow)

def wordpiece_ids(word: str, vocab: dict[str, int]) -> list[int]:
    """Greedy longest-match-first split of one token; no full match gives [UNK]."""
    if len(word) > MAX_WORD_CHARS:
        return [UNK]
    ids, start = [], 0
    while start < len(word):
        end = len(word)
        found = None
        while end > start:
            piece = word[start:end] if start == 0 else "##" + word[start:end]
            if piece in vocab:
                found = vocab[piece]
                break
            end -= 1
        if found is None:
            return [UNK]
        ids.append(found)
        start = end
    return ids


def wordpiece_encoder(spark, vocab: DataFrame):
    """A pandas UDF mapping token arrays to [CLS] ids [SEP] with a broadcast vocabulary."""
    n = vocab.count()
    if n > MAX_BROADCAST_VOCAB:
        raise ValueError(f"vocabulary of {n} entries is too large to broadcast")
    table = {r["token"]: int(r["token_id"]) for r in vocab.select("token", "token_id").collect()}
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(tokens: pd.Series) -> pd.Series:
        v = shared.value

        @lru_cache(maxsize=100_000)
        def one(word):
            return tuple(wordpiece_ids(word, v))

        def row(ts):
            ids = [CLS]
            for t in (ts if ts is not None else []):
                ids.extend(one(t))
            ids.append(SEP)
            return ids
        return tokens.map(row)
    return encode


# ------------------------------------------------------------ WordPiece vocabulary learning

def _initial_pieces(word: str, alphabet: set[str]) -> list[list[str]]:
    """The word as single characters, parted where a character is not in the alphabet."""
    runs: list[list[str]] = [[]]
    for i, c in enumerate(word):
        if c in alphabet:
            runs[-1].append("##" + c if i else c)
        else:
            runs.append([])
    return [run for run in runs if run]


def learn_wordpiece(word_counts: DataFrame, vocab_size: int = 10_000, alphabet_size: int = 1000,
                    min_frequency: int = 2, merges_per_round: int = 200) -> list[str]:
    """Learn subword entries from (word, n) counts by rounds of distributed pair merges.

    Each round counts adjacent piece pairs over all words (one grouped aggregate), scores them
    by count(ab) / (count(a) * count(b)) and applies up to ``merges_per_round`` pairs whose
    pieces do not overlap, so many merges share one pass. Every learned entry occurs at least
    ``min_frequency`` times as the corresponding part of a word. Rounds go on until the vocabulary
    is full or no pair is left.
    """
    work_dir(word_counts.sparkSession)
    chars = (word_counts.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c"), "n")
             .where(F.col("c") != "").groupBy("c").agg(F.sum("n").alias("f"))
             .where(F.col("f") >= min_frequency)
             .orderBy(F.col("f").desc(), F.col("c")).limit(alphabet_size).collect())
    alphabet = [r["c"] for r in chars]
    vocab = list(SPECIAL_TOKENS) + alphabet + ["##" + c for c in alphabet]
    seen = set(vocab)
    allowed = set(alphabet)
    words = word_counts.where(F.col("n") > 0)
    seg_schema = "pieces array<string>, n long"

    def init(batches):
        for pdf in batches:
            runs = [(run, n) for w, n in zip(pdf["word"], pdf["n"]) for run in _initial_pieces(w, allowed)]
            yield pd.DataFrame(runs, columns=["pieces", "n"])
    segs = words.mapInPandas(init, seg_schema).where(F.size("pieces") > 1).cache()
    while len(vocab) < vocab_size:
        pairs = segs.select("n", F.explode(F.arrays_zip(
            F.slice("pieces", 1, F.size("pieces") - 1).alias("a"),
            F.slice("pieces", 2, F.size("pieces")).alias("b"))).alias("p")).select(
            "n", "p.a", "p.b")
        pair_n = pairs.groupBy("a", "b").agg(F.sum("n").alias("nab")).where(
            F.col("nab") >= min_frequency)
        piece_n = segs.select("n", F.explode("pieces").alias("t")).groupBy("t").agg(
            F.sum("n").alias("nt"))
        scored = (pair_n.join(piece_n.withColumnRenamed("t", "a").withColumnRenamed("nt", "na"),
                              "a")
                  .join(piece_n.withColumnRenamed("t", "b").withColumnRenamed("nt", "nb"), "b")
                  .select("a", "b", "nab", (F.col("nab") / (F.col("na") * F.col("nb")))
                          .alias("score")))
        top = scored.orderBy(F.col("score").desc(), F.col("nab").desc(), "a", "b") \
            .limit(merges_per_round * 4).collect()
        if not top:
            break
        used, chosen = set(), []
        for r in top:
            if r["a"] in used or r["b"] in used:
                continue
            merged = r["a"] + r["b"][2:]
            used.update([r["a"], r["b"]])
            chosen.append((r["a"], r["b"], merged))
            if len(chosen) >= merges_per_round or len(vocab) + len(chosen) >= vocab_size:
                break
        table = {(a, b): m for a, b, m in chosen}
        for _, _, m in chosen:
            if m not in seen:
                seen.add(m)
                vocab.append(m)

        def apply(batches, table=table):
            for pdf in batches:
                def merge(ps):
                    out, i, ps = [], 0, list(ps)
                    while i < len(ps):
                        if i + 1 < len(ps) and (ps[i], ps[i + 1]) in table:
                            out.append(table[(ps[i], ps[i + 1])])
                            i += 2
                        else:
                            out.append(ps[i])
                            i += 1
                    return out
                yield pd.DataFrame({"pieces": pdf["pieces"].map(merge), "n": pdf["n"]})
        nxt = segs.mapInPandas(apply, seg_schema).where(F.size("pieces") > 1)
        nxt = nxt.checkpoint(eager=True)
        segs.unpersist()
        segs = nxt
    return vocab[:vocab_size]


# ------------------------------------------------------------------------- gazetteer matching

BROADCAST_PHRASES = 200_000
_PIECE = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]"  # a run of letters and digits, or any other character


def _pieces(col: Column) -> Column:
    return F.regexp_extract_all(col, F.lit(_PIECE), 0)


def phrase_mentions(texts: DataFrame, key: str, text_col: str, phrases: DataFrame, phrase_col: str) -> DataFrame:
    """(key, mention) for every occurrence of a phrase in a text, exact and with no letter or digit beside it.

    From left to right the longest phrase at each place wins, and matched characters are not used again.
    Phrases and texts are cut into the same pieces. Where a piece begins some phrase, the runs of as many pieces as
    such phrases have are joined to the phrases; these are never collected. NULL and empty texts or phrases
    match nothing.
    """
    listed = (phrases.select(F.col(phrase_col).alias("mention")).where("mention <> ''").distinct()
              .withColumn("parts", _pieces(F.col("mention"))))
    starts = listed.groupBy(F.get("parts", F.lit(0)).alias("start")).agg(F.collect_set(F.size("parts")).alias("sizes"))
    places = texts.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                          _pieces(F.col(text_col)).alias("pieces")).select("*", F.posexplode("pieces").alias("at", "start"))
    runs = (places.join(maybe_broadcast(starts), "start").select("row", "key", "at", "pieces", F.explode("sizes").alias("size"))
            .select("row", "key", "at", "size", F.array_join(F.slice("pieces", F.col("at") + 1, F.col("size")), "").alias("mention"),
                    F.concat_ws("", F.get("pieces", F.col("at") - 1), F.get("pieces", F.col("at") + F.col("size"))).alias("beside")))
    found = (runs.where(~F.col("beside").rlike(r"[\p{L}\p{N}]"))
             .join(maybe_broadcast(listed.select("mention"), BROADCAST_PHRASES), "mention"))

    def take(state: Column, hit: Column) -> Column:
        free = hit["at"] >= state["next"]
        return F.when(free, F.struct((hit["at"] - hit["longer"]).alias("next"),
                                     F.concat(state["kept"], F.array(hit["mention"])).alias("kept"))).otherwise(state)

    hits = F.array_sort(F.collect_list(F.struct("at", (-F.col("size")).alias("longer"), "mention")))
    none = F.struct(F.lit(0).alias("next"), F.expr("cast(array() as array<string>)").alias("kept"))
    return (found.groupBy("row", "key").agg(hits.alias("hits"))
            .select(F.col("key").alias(key), F.explode(F.aggregate("hits", none, take)["kept"]).alias("mention")))
