"""Film review jobs over ``reviews`` (free text, label 1 positive / 0 negative, NULL to score)
and the ``entity_gazetteer`` phrase list.

Two encodings are offered: word ids from a first-appearance vocabulary (cleaned text split on
spaces) and subword ids from a WordPiece vocabulary over normalised tokens, cut or padded to a
fixed length with an attention mask.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IDF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics, split, text
from ..operators.epochs import order_features, positive_chance, train_in_epochs
from ..operators.models import positive_probability
from ..session import data_tag, fresh_path, output_path, stored
from ..sources.stores import cached_dataset, exists
from ..sources.tables import read_table

SEED = 42
SEQ_LEN = 128
SCALED_LEN = 512
SUBMISSION_THRESHOLD = 0.08
STANDIN_MIN_REVIEWS = 20


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews")


def _words(df: DataFrame) -> DataFrame:
    return df.select("review_id", "label",
                     text.space_words(text.clean_text(F.col("text"))).alias("words"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return _reviews(spark, root).select("review_id", text.clean_text(F.col("text")).alias("clean"))


def word_lengths(spark: SparkSession, root: str) -> DataFrame:
    counts = _words(_reviews(spark, root)).select("review_id",
                                                  F.size("words").cast("int").alias("n_words"))
    longest = counts.agg(F.max("n_words")).first()[0]
    return counts.select("review_id", "n_words",
                         (F.col("n_words") == F.lit(longest)).alias("is_longest"))


def _word_vocab(df: DataFrame) -> DataFrame:
    labelled = _words(df).where(F.col("label").isNotNull())
    return text.word_vocabulary(labelled, "review_id", "words")


def word_vocab(spark: SparkSession, root: str) -> DataFrame:
    return _word_vocab(_reviews(spark, root))


def encode_words(spark: SparkSession, root: str) -> DataFrame:
    """Word ids cut or right-padded to the longest labelled review's word count."""
    df = _reviews(spark, root)
    words = _words(df).cache()
    vocab = _word_vocab(df).cache()
    longest = words.where(F.col("label").isNotNull()).agg(F.max(F.size("words"))).first()[0] or 0
    enc = text.encode_with_vocab(words, "review_id", "words", vocab, longest)
    return enc.select("review_id", text.pad_to(F.col("ids"), longest).alias("ids"))


def encode_words_scaled(spark: SparkSession, root: str) -> DataFrame:
    """512 word ids divided by the vocabulary size; a review with any unknown word is zeros."""
    df = _reviews(spark, root)
    words = _words(df).cache()
    vocab = _word_vocab(df).cache()
    size = (vocab.agg(F.max("word_id")).first()[0] or 1) + 1
    enc = text.encode_with_vocab(words, "review_id", "words", vocab, SCALED_LEN)
    known = F.col("n_unknown") == 0
    scaled = F.transform(text.pad_to(F.col("ids"), SCALED_LEN),
                         lambda x: (x / F.lit(float(size))).cast("float"))
    zeros = F.array_repeat(F.lit(0.0).cast("float"), SCALED_LEN)
    return enc.select("review_id", F.when(known, scaled).otherwise(zeros).alias("values"),
                      known.alias("known"))


def _tokens(df: DataFrame) -> DataFrame:
    return df.select("review_id", "label", text.normalized_tokens(F.col("text")).alias("tokens"))


def bert_normalize(spark: SparkSession, root: str) -> DataFrame:
    tok = _tokens(_reviews(spark, root))
    return tok.select("review_id", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


def standin_vocab(tokens: DataFrame, min_reviews: int = STANDIN_MIN_REVIEWS) -> DataFrame:
    """Fixed vocabulary: specials, then tokens in at least ``min_reviews`` reviews, every single
    character and its '##' form, sorted by code point and numbered from 5."""
    per_review = tokens.select("review_id", F.explode("tokens").alias("t")).distinct()
    frequent = per_review.groupBy("t").agg(F.count(F.lit(1)).alias("r")).where(
        F.col("r") >= min_reviews).select("t")
    chars = per_review.select(F.explode(F.split("t", "")).alias("t")).where(F.col("t") != "") \
        .distinct()
    entries = frequent.unionByName(chars).unionByName(
        chars.select(F.concat(F.lit("##"), "t").alias("t"))).distinct()
    ranked = entries.orderBy("t").collect()
    spark = tokens.sparkSession
    rows = [(t, i) for i, t in enumerate(text.SPECIAL_TOKENS)] + \
        [(r["t"], i + len(text.SPECIAL_TOKENS)) for i, r in enumerate(ranked)]
    return spark.createDataFrame(rows, "token string, token_id int")


def _standin_encoded(spark, root):
    tok = _tokens(_reviews(spark, root)).cache()
    vocab = standin_vocab(tok)
    enc = text.wordpiece_encoder(spark, vocab)
    return tok.select("review_id", "label", enc(F.col("tokens")).alias("ids"))


def wordpiece_encode(spark: SparkSession, root: str) -> DataFrame:
    enc = _standin_encoded(spark, root)
    return enc.select("review_id", "ids", F.size("ids").cast("int").alias("n_ids"))


def padded(ids_df: DataFrame, length: int = SEQ_LEN) -> DataFrame:
    return ids_df.select("review_id", text.pad_to(F.col("ids"), length).alias("input_ids"),
                         text.mask_for(F.col("ids"), length).alias("attention_mask"))


def pad_and_mask(spark: SparkSession, root: str) -> DataFrame:
    return padded(_standin_encoded(spark, root))


def review_encoding_cache(spark: SparkSession, root: str, location: str | None = None,
                          force: bool = False) -> DataFrame:
    """Padded encodings stored once with a completion marker and reused on later runs."""
    location = location or output_path(spark, "reviews", "encodings", data_tag(spark, root))
    df, _ = cached_dataset(spark, location, lambda: pad_and_mask(spark, root), force=force)
    return df


def vocab_coverage(spark: SparkSession, root: str) -> DataFrame:
    p = pad_and_mask(spark, root)
    agg = p.agg(F.count(F.lit(1)).alias("n"),
                F.sum(F.size(F.filter("input_ids", lambda x: x == text.UNK))).alias("unk"),
                F.sum(F.size(F.filter("input_ids", lambda x: x != text.PAD))).alias("tok"))
    return agg.select(
        (F.col("n") * SEQ_LEN).cast("long").alias("n_cells"),
        F.coalesce("unk", F.lit(0)).cast("long").alias("n_unknown"),
        F.coalesce("tok", F.lit(0)).cast("long").alias("n_tokens"),
        (100 * (1 - F.try_divide(F.col("unk").cast("double"), F.col("n") * SEQ_LEN)))
        .alias("coverage_with_padding"),
        (100 * (1 - F.try_divide(F.col("unk").cast("double"), F.col("tok"))))
        .alias("coverage_without_padding"))


def sentiment_labels(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in score e / (e + d) from '!' and '.' counts; Positive strictly above 0.5."""
    df = _reviews(spark, root)
    e = F.size(F.split(F.col("text"), "!", -1)) - 1
    d = F.size(F.split(F.col("text"), r"\.", -1)) - 1
    p = F.when((e + d) == 0, F.lit(0.5)).otherwise(e / (e + d))
    s = df.select("review_id", p.alias("score"))
    positive = F.col("score") > 0.5
    return s.select("review_id", "score",
                    F.when(positive, "Positive").otherwise("Negative").alias("sentiment"),
                    F.when(positive, F.col("score")).otherwise(1 - F.col("score"))
                    .alias("confidence"),
                    (F.col("score") >= SUBMISSION_THRESHOLD).cast("int").alias("category"))


def entity_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Gazetteer mentions (exact, boundary-checked, leftmost-longest) grouped by label."""
    gaz = read_table(spark, root, "entity_gazetteer")
    found = text.phrase_mentions(_reviews(spark, root), "review_id", "text", gaz, "phrase")
    labelled = found.join(gaz.select(F.col("phrase").alias("mention"), "label").distinct(), "mention")
    return labelled.groupBy("label", "mention").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.count_distinct("review_id").alias("n_reviews"))


def training_batches(spark: SparkSession, root: str, size: int = 32) -> DataFrame:
    df = _reviews(spark, root).where(F.col("label").isNotNull()).select("review_id")
    return split.batches(df, "review_id", size, SEED).select("review_id", "batch_id",
                                                             "position_in_batch")


def rounded_split(df: DataFrame, key: str, label: str, share: float, seed) -> DataFrame:
    """Stratified holdout with round(share * class count) test rows per class."""
    from ..functions.hashing import key_hash
    from ..functions.ranking import hash_positions
    counts = {r[label]: r["n"] for r in
              df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    q = {c: int(math.floor(share * n + 0.5)) for c, n in counts.items()}
    spark = df.sparkSession
    quotas = spark.createDataFrame(list(q.items()), f"`{label}` int, __q long")
    ranked = hash_positions(df.withColumn("__h", key_hash(key, seed)), "__h", key,
                            groups=[label], out="__pos")
    return ranked.join(F.broadcast(quotas), label).withColumn(
        "split", F.when(F.col("__pos") < F.col("__q"), "test").otherwise("train")) \
        .drop("__h", "__pos", "__q")


def bag_of_subwords_model(train: DataFrame, ids_col: str, label: str) -> PipelineModel:
    """Counts of subword ids, IDF weighting and L2 logistic regression."""
    stages = [CountVectorizer(inputCol=ids_col, outputCol="tf", minDF=2.0),
              IDF(inputCol="tf", outputCol="features"),
              LogisticRegression(labelCol=label, featuresCol="features", regParam=0.01,
                                 elasticNetParam=0.0, maxIter=100)]
    return Pipeline(stages=stages).fit(train.withColumn(label, F.col(label).cast("double")))


def _as_strings(col):
    return F.transform(col, lambda x: x.cast("string"))


def text_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out positive probabilities of a classifier on subwords and their neighbouring pairs.

    Vocabulary and weights see training reviews only; a tenth of these measure every epoch. Accuracy and ROC AUC per
    part, and the training and validation loss of each epoch, are written as side outputs."""
    df = _reviews(spark, root).where(F.col("label").isNotNull())
    parts = rounded_split(df.select("review_id", "label"), "review_id", "label", 0.2, SEED)
    data = stored(_tokens(df).join(parts.select("review_id", "split"), "review_id"), "classifier_tokens")
    vocab = learned_vocab(spark, data.where(F.col("split") == "train"), force=True,
                          location=fresh_path(spark, "reviews", "classifier_vocab"))
    enc = text.wordpiece_encoder(spark, vocab)
    measured = F.pmod(F.xxhash64(F.lit(SEED), "review_id"), F.lit(10)) == 0
    coded = stored(data.select("review_id", "label", "split", measured.alias("valid"), enc(F.col("tokens")).alias("ids"))
                   .withColumn("slots", order_features(F.col("ids"))).drop("ids")
                   .repartition("review_id").sortWithinPartitions(F.xxhash64("review_id")), "classifier_features")
    weights, curve = train_in_epochs(coded.where(F.col("split") == "train"))
    scored = stored(coded.select("review_id", "label", "split",
                                 positive_chance(spark, weights)("slots").alias("probability")), "classifier_scores")
    report = []
    for part in ("train", "test"):
        s = scored.where(F.col("split") == part).withColumn(
            "pred", (F.col("probability") >= 0.5).cast("int"))
        r = metrics.rates(metrics.confusion(s, "label", "pred"))
        report.append((part, r["accuracy"], metrics.roc_auc(s, "label", "probability")))
    spark.createDataFrame(report, "part string, accuracy double, roc_auc double") \
        .write.mode("overwrite").parquet(fresh_path(spark, "reviews", "classifier_report"))
    spark.createDataFrame(curve, "epoch int, train_loss double, valid_loss double, is_best boolean") \
        .write.mode("overwrite").parquet(fresh_path(spark, "reviews", "classifier_history"))
    return scored.where(F.col("split") == "test").select("review_id", "label", "probability")


def learned_vocab(spark: SparkSession, train_tokens: DataFrame, location: str,
                  force: bool = False, size: int = 10_000) -> DataFrame:
    """WordPiece vocabulary learned from training tokens, stored as (token, token_id) and
    reloaded on later runs unless ``force``; the corpus is written one text per line."""
    if not force and exists(spark, f"{location}/vocab/_SUCCESS"):
        return spark.read.parquet(f"{location}/vocab")
    train_tokens.select(F.concat_ws(" ", "tokens").alias("value")).write.mode("overwrite") \
        .text(f"{location}/corpus")
    counts = train_tokens.select(F.explode("tokens").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))
    entries = text.learn_wordpiece(counts, vocab_size=size)
    spark.createDataFrame(list(zip(entries, range(len(entries)))), "token string, token_id int") \
        .write.mode("overwrite").parquet(f"{location}/vocab")
    return spark.read.parquet(f"{location}/vocab")


def wordpiece_vocab(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    """Subword vocabulary of the labelled reviews; learned once for each state of the data unless ``force``."""
    tok = _tokens(_reviews(spark, root)).where(F.col("label").isNotNull())
    return learned_vocab(spark, tok, output_path(spark, "reviews", "wordpiece", data_tag(spark, root)), force=force)


def review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Train on labelled reviews (subword vocabulary of at most 10,000 learned from them,
    128 ids each) and score every unlabelled review; a submission file is written."""
    df = _tokens(_reviews(spark, root)).cache()
    train = df.where(F.col("label").isNotNull())
    base = fresh_path(spark, "reviews", "sentiment")
    vocab = learned_vocab(spark, train, f"{base}", force=True)
    enc = text.wordpiece_encoder(spark, vocab)
    coded = df.select("review_id", "label", enc(F.col("tokens")).alias("full"))
    coded = coded.select("review_id", "label", text.pad_to(F.col("full"), SEQ_LEN).alias("ids"),
                         _as_strings(F.slice("full", 1, SEQ_LEN)).alias("ids_s"))
    cache_loc = f"{base}/train_encodings"
    train_coded, _ = cached_dataset(spark, cache_loc,
                                    lambda: coded.where(F.col("label").isNotNull()), force=True)
    model = bag_of_subwords_model(train_coded, "ids_s", "label")
    model.write().overwrite().save(f"{base}/model")
    scored = model.transform(coded.where(F.col("label").isNull()))
    out = scored.select("review_id", positive_probability().alias("Predictions")).select(
        "review_id", "Predictions",
        (F.col("Predictions") >= SUBMISSION_THRESHOLD).cast("int").alias("Category"))
    out.select("review_id", "Category").write.mode("overwrite").option("header", True) \
        .csv(f"{base}/submission")
    return out


# ------------------------------------------------------- SQL checks (run by the tests in DuckDB)

PUNCTUATION_SCORE_SQL = """
WITH c AS (SELECT review_id, length(text) - length(replace(text, '!', '')) AS e,
                  length(text) - length(replace(text, '.', '')) AS d FROM reviews),
s AS (SELECT review_id, CASE WHEN e + d = 0 THEN 0.5 ELSE e / (e + d) END AS score FROM c)
SELECT review_id, score, CASE WHEN score > 0.5 THEN 'Positive' ELSE 'Negative' END AS sentiment,
       CASE WHEN score > 0.5 THEN score ELSE 1 - score END AS confidence,
       CAST(score >= 0.08 AS INTEGER) AS category
FROM s"""

REVIEW_BATCHES_SQL = """
WITH h AS (SELECT review_id,
                  ('0x' || substr(md5('42:' || CAST(review_id AS VARCHAR)), 1, 15))::BIGINT AS h
           FROM reviews WHERE label IS NOT NULL),
r AS (SELECT review_id, row_number() OVER (ORDER BY h, review_id) - 1 AS pos FROM h)
SELECT review_id, CAST(pos // 32 AS BIGINT) AS batch_id,
       CAST(pos % 32 AS INTEGER) AS position_in_batch FROM r"""

# Unicode white space spelled out, since the SQL engine's \s covers ASCII only.
_WHITE = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

WORD_COUNTS_SQL = f"""
WITH c AS (SELECT review_id,
                  CAST(len(list_filter(string_split(regexp_replace(lower(text), '[^a-z{_WHITE}]', '',
                                                                    'g'), ' '),
                                       lambda w: w <> '')) AS INTEGER) AS n_words
           FROM reviews)
SELECT review_id, n_words, n_words = MAX(n_words) OVER () AS is_longest FROM c"""
