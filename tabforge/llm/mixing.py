"""Document rates that bring a corpus to target shares of its domains.

A classifier trained on the labelled table gives every document a probability for each domain, so a
document belongs to several domains in part. A document's rate is 1 less its probabilities times one
step for each domain, or 0 if that is negative. Damped Gauss-Newton iterations find the steps that bring
expected domain tokens nearest to their targets. Each needs only a few sums from the cluster; rates follow
from the steps in place.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.storage import saved

SAMPLE_DOCUMENTS = 20_000
FEATURES = 1 << 12
TOLERANCE = 1e-6
MOST_STEPS = 50


def domain_posteriors(docs: DataFrame, labels: DataFrame, domains: list[str], id_column: str = "doc_id",
                      text_column: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``docs`` with tokens (words between white space) and posterior, a probability for each domain.

    ``labels`` has an id and a column domain; at most ``sample_documents`` of its rows, picked by a
    hash of the id, train the classifier. Without labelled documents of two domains, all get the same
    probabilities: 1 for the only domain seen, or even ones.
    """
    texts = docs.withColumn("_text", F.coalesce(text_column, F.lit("")))
    known = (labels.where(F.col("domain").isin(domains) & F.col(id_column).isNotNull())
             .groupBy(id_column).agg(F.min("domain").alias("domain"))
             .orderBy(F.xxhash64(id_column), id_column).limit(sample_documents)
             .withColumn("_label", F.array_position(F.lit(domains), F.col("domain")).cast("double") - 1))
    sample = texts.select(id_column, "_text").join(F.broadcast(known), id_column).select("_text", "_label")
    split = Tokenizer(inputCol="_text", outputCol="_words")
    features = Pipeline(stages=[split, HashingTF(inputCol="_words", outputCol="_counts", numFeatures=FEATURES),
                                Normalizer(inputCol="_counts", outputCol="_features")])
    prepared = features.fit(sample)
    ready = saved(prepared.transform(sample).select("_features", "_label"), "labelled-features")
    seen = sorted(int(r[0]) for r in ready.select("_label").distinct().collect())
    words = prepared.transform(texts)
    if len(seen) > 1:
        model = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability", maxIter=30,
                                   regParam=1e-3, family="multinomial").fit(ready)
        found = vector_to_array("_probability")
        posterior = F.array(*(F.coalesce(F.get(found, F.lit(i)), F.lit(0.0)) for i in range(len(domains))))
        words = model.transform(words)
    else:
        share = [float(i in seen) if seen else 1 / len(domains) for i in range(len(domains))]
        posterior = F.array(*map(F.lit, share))
    tokens = F.size(F.array_remove("_words", "")).cast("long")
    return words.select(*docs.columns, tokens.alias("tokens"), posterior.alias("posterior"))


def _rate(steps: np.ndarray) -> Column:
    """Rates after moving by ``steps`` along the domains: never negative."""
    moved = F.lit(1.0)
    for i, step in enumerate(steps.tolist()):
        moved = moved - F.get("posterior", F.lit(i)) * F.lit(step)
    return F.greatest(F.lit(0.0), moved)


def fit_rates(scored: DataFrame, weights: list[float]) -> np.ndarray:
    """Domain steps whose rates bring expected domain tokens nearest to ``weights`` of all tokens."""
    size = len(weights)
    share = [F.get("posterior", F.lit(i)) for i in range(size)]

    def measure(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain, and how they follow the steps."""
        rate = _rate(steps)
        sums = [F.sum(F.col("tokens") * rate * p) for p in share]
        sums += [F.sum(F.when(rate > 0, F.col("tokens") * p * q).otherwise(0.0)) for p in share for q in share]
        row = np.array([float(x or 0) for x in scored.agg(*sums).first()])
        return row[:size], row[size:].reshape(size, size)

    total = float(scored.agg(F.sum("tokens")).first()[0] or 0)
    steps = np.zeros(size)
    if not total:
        return steps
    target = np.array(weights, float) / sum(weights) * total
    reached, slope = measure(steps)
    gap = float(np.sum((reached - target) ** 2))
    pace = 1.0
    for _ in range(MOST_STEPS):
        if gap <= (TOLERANCE * total) ** 2 or pace < 1e-4:
            break
        gradient = slope @ (reached - target)
        curve = slope @ slope + 1e-12 * np.trace(slope @ slope) * np.eye(size)
        tried = steps + pace * np.linalg.lstsq(curve, gradient, rcond=None)[0]
        now, now_slope = measure(tried)
        now_gap = float(np.sum((now - target) ** 2))
        if now_gap < gap:
            steps, reached, slope, pace = tried, now, now_slope, min(1.0, 2 * pace)
            gap = now_gap
        else:
            pace /= 4
    return steps


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float], id_column: str = "doc_id",
        text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with tokens, posterior and rate for every row.

    ``rate`` says how often to read a document so that the expected share of tokens of each domain
    comes as near as possible to ``targets`` while the size of the corpus stays. Posteriors stand in
    the order of the domains' names. A document without words has no weight in the fit. Repeated rows
    stay, with equal rates.
    """
    domains = sorted(targets)
    added = ("tokens", "posterior", "rate")
    scored = domain_posteriors(docs.drop(*added), labels, domains, id_column, text_column)
    columns = [c for c in keep or docs.columns if c not in added]
    scored = saved(scored.select(*columns, "tokens", "posterior"), "posteriors")
    steps = fit_rates(scored, [targets[d] for d in domains])
    return scored.withColumn("rate", _rate(steps))
