"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``edges`` (columns a, b); returns (node, root).

    Alternates two steps until nothing changes: every node hangs its larger neighbours on the
    smallest node it knows, then every node hangs its smaller neighbours there. Hubs are safe:
    minima are pre-aggregated and the joins are plain equi-joins that Spark splits when skewed.
    A graph without edges gives no rows.
    """
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = saved(ordered.distinct(), "edges")
    state = _summary(current)
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = (both.where("b > a").join(smallest, "a").where("b <> m")
                .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smallest = hung.groupBy("a").agg(F.min("b").alias("m"))
        lower = (hung.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        current = saved(lower.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct(), "edges")
        before, state = state, _summary(current)
        if before == state:
            break
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
