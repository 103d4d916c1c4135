"""The operators of this package over the shared tables; each takes (spark, folder of the tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.llm import clustering, language, merkle, toxicity, warc
from tabforge.llm.decontamination import contamination
from tabforge.llm.fingerprints import successive_fingerprints
from tabforge.llm.licenses import license_scan
from tabforge.llm.mixing import mix
from tabforge.llm.product_search import highest_products
from tabforge.llm.similarity_join import similarity_components
from tabforge.llm.storage import saved
from tabforge.llm.url_filter import Rule, judge_urls
from tabforge.llm.vectors import whole_vectors
from tabforge.llm.wrappers import extract_text
from tabforge.sources.tables import read_table

URL_RULES = [
    Rule("com", "/", block=False),
    Rule("example.com", "/en/", block=True),
    Rule("www.example.com", "/en/", block=False),
    Rule("net", "/es/", block=True),
    Rule("net", "/fr/", block=True),
]
DOMAIN_WEIGHTS = {"good": 0.8, "poor": 0.17, "toxic": 0.03}


def fold(folds: int) -> Column:
    """A document's fold, from its id."""
    return F.expr(f"crc32(cast(doc_id as string)) % {folds}")


def label_domains(labels: DataFrame) -> DataFrame:
    """Labelled documents as one domain each: toxic, or else good or poor by their quality."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good")
                         .when(F.col("quality") == 0, "poor").alias("domain"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """MinHash fingerprints of every document and an edited copy, with their likeness."""
    return successive_fingerprints(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items they come from."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, root, "pages"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    model = toxicity.train(docs, labels.where(~held_out))
    scored = toxicity.score(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
    return (scored.withColumnRenamed("toxicity", "score")
            .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return judge_urls(read_table(spark, root, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names."""
    return license_scan(read_table(spark, root, "documents").select("doc_id", "text"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back by offset."""
    pages = read_table(spark, root, "pages")
    records = warc.read_records(warc.normalise_archives(spark, warc.write_archives(pages)))
    kind = pages.schema["page_id"].dataType
    return records.select(F.expr("nullif(record_id, '')").cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rates that bring the documents to the target shares of good, poor and toxic text."""
    mixed = mix(read_table(spark, root, "documents"), label_domains(read_table(spark, root, "labels")),
                DOMAIN_WEIGHTS, keep=["doc_id", "source"])
    shares = [F.get("posterior", F.lit(i)).alias(f"p_{name}") for i, name in enumerate(sorted(DOMAIN_WEIGHTS))]
    return mixed.select("doc_id", "source", "tokens", *shares, "rate")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose runs of four words agree to 85 hundredths or more."""
    found = similarity_components(read_table(spark, root, "documents"), shingle_words=4, percent=85)
    return found.withColumnRenamed("component", "component_id")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle tree over all documents, by source, and whether each document still leads to its root.

    To show what the manifest detects, documents whose id has an even CRC-32 lose their line breaks before they are
    checked; ``verified`` is false for those that had any.
    """
    docs = read_table(spark, root, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    altered = F.when(fold(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = docs.select(*fields, "text", merkle.row_digest(*map(F.col, fields), altered).alias("seen_leaf"))
    leaf = merkle.row_digest(*map(F.col, fields), F.col("text"))
    signed = merkle.manifest(rows, leaf, group="source", order="doc_id", keep=["doc_id", "seen_leaf"])
    folded = merkle.fold(F.col("seen_leaf"), F.col("proof"))
    return (signed.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.proof_text(F.col("proof")), 256)
                          .alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight exact k-means clusters of the embeddings after ten rounds, with their inertia."""
    vectors = saved(whole_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding", 1024, length=64), "vectors")
    first = vectors.orderBy(F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")), 256).asc_nulls_last(), "v").limit(8)
    assigned, centroids = clustering.cluster(vectors, [row.v for row in first.collect()], rounds=10)
    assigned = saved(assigned, "assigned")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # one row a cluster
    digests = F.array(*[F.sha2(F.lit(",".join(map(str, c))), 256) for c in centroids])
    return (assigned.join(F.broadcast(sums), "cluster")
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                    F.get(digests, F.col("cluster")).cast("string").alias("centroid_sha256")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the highest inner products for every fiftieth one."""
    vectors = whole_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding", 256)
    found = highest_products(vectors, F.col("id") % 50 == 0, k=5)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
