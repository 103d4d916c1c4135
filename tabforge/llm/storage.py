"""Intermediate tables written to the cluster's shared folder, so later steps survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.session import fresh_path

BROADCAST_ROWS = 1_000_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared work folder and read back."""
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A hint to broadcast ``df`` if it is short; beyond that Spark joins by shuffle. Give it saved,
    narrow tables only: it counts the rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
