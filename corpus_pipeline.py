"""From raw documents to a weighted training corpus.

Each stage takes (spark, docs, folder of the tables) and returns the documents it keeps; the last adds
reading rates. ``run`` writes every stage's result to the shared work folder and reads it back, so lost
executors never cost more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import language, toxicity
from tabforge.llm.decontamination import contamination
from tabforge.llm.mixing import mix
from tabforge.llm.queries import DOMAIN_WEIGHTS, label_domains
from tabforge.llm.similarity_join import similarity_components
from tabforge.llm.storage import broadcast_if_small, saved
from tabforge.sources.tables import read_table

# Text of a learned language is parsed into phrases of three to six letters; random strings into shorter ones.
SHORTEST_PHRASES = 1.8
# A text with fewer letters has too few phrases for their mean length to tell.
LETTERS_TO_JUDGE = 12


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents whose toxicity reaches the threshold."""
    model = toxicity.train(docs, read_table(spark, root, "labels"))
    scored = toxicity.score(docs, model)
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents without letters and those that fit none of the labelled languages.

    Documents too short to judge stay if they have a letter.
    """
    named = language.identify(docs, language.train(docs))
    short = F.length(F.regexp_replace("text", r"\P{L}+", "")) < LETTERS_TO_JUDGE
    fits = (F.col("phrase_letters") >= SHORTEST_PHRASES) | short
    return named.where((F.col("lang_pred") != language.UNDETERMINED) & fits).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of repeated rows.

    Documents without words are no copies of each other; those without an id all stay.
    """
    groups = saved(similarity_components(docs).select("doc_id", "component").where("doc_id is not null"), "groups")
    copies = groups.where("component <> doc_id").select("doc_id").distinct()
    repeated = saved(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    kept = docs.join(broadcast_if_small(saved(copies, "copies")), "doc_id", "left_anti")
    once = kept.join(broadcast_if_small(repeated), "doc_id", "left_anti")
    twice = kept.join(broadcast_if_small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(twice).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents of which a twentieth or more stands in benchmark items."""
    found = contamination(docs, read_table(spark, root, "benchmark")).where("contaminated").select("doc_id").distinct()
    found = broadcast_if_small(saved(found, "contaminated")).withColumnRenamed("doc_id", "hit_id")
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left_anti").select(*docs.columns)


def weigh_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the rate at which to read each document to reach the target shares of good and poor text."""
    return mix(docs, label_domains(read_table(spark, root, "labels")), DOMAIN_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", weigh_domains),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
