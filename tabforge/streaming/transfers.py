"""Exactly-once streaming over transfer deliveries.

Transfers arrive as Parquet files in a landing folder (or a single file). Redelivered copies
share ``txn_id`` and ``ingested_at``. Every batch keeps the first copy of each delivery that no
earlier batch had, however late its file lands: ids already taken are looked up in a table kept
beside the checkpoint, of which only the arrival dates found in the batch are read. All writes go
to a folder named by the batch id and replace it on replay, so a stopped and restarted job counts
every delivery once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..ml_vectors import first_probability
from ..session import output_path
from ..sources.stores import exists, hadoop_fs
from ..sources.tables import SCHEMAS, table_path


def transfer_stream(spark: SparkSession, source: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of transfer files with the declared schema.

    ``source`` is a landing folder, or a single file (read through its folder with a file-name
    filter, since a streaming file source watches folders).
    """
    reader = spark.readStream.schema(SCHEMAS["transactions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, path = hadoop_fs(spark, source)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(
            path.getParent().toString())
    return reader.parquet(source)


def _utc_day(time: str) -> Column:
    """Day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def new_deliveries(batch: DataFrame, batch_id: int, taken: str) -> DataFrame:
    """Rows of ``batch`` with a txn_id that no other batch in the table ``taken`` has, one each; their
    ids are added to that table. Rows without a txn_id count as one delivery per batch."""
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(["txn_id"]).withColumn("arrived", _utc_day("ingested_at"))
    if exists(spark, taken):
        dates = [r[0] for r in batch.select(_utc_day("ingested_at")).distinct().collect()]
        known = (spark.read.schema("txn_id long, batch_id long, arrived date").parquet(taken)
                 .where((F.col("batch_id") != batch_id) &
                        (F.col("arrived").isin([d for d in dates if d]) | F.col("arrived").isNull())))
        fresh = fresh.join(known.select("txn_id"), "txn_id", "left_anti")
    (fresh.select("txn_id", "arrived").write.mode("overwrite").partitionBy("arrived")
     .parquet(f"{taken}/batch_id={batch_id}"))
    return fresh.select(*batch.columns)


def _location(spark: SparkSession, name: str, source: str) -> str:
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return output_path(spark, "streams", name, tag)


def _run(writer, available_now: bool = True):
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    q.awaitTermination()
    return q


def _write_new(stream: DataFrame, target: str, checkpoint: str,
               shape: Callable[[DataFrame], DataFrame]) -> None:
    """Write ``shape`` of every batch's new deliveries to the batch's own folder under ``target``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = new_deliveries(batch, batch_id, f"{checkpoint}/deliveries")
        shape(fresh).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
    _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def run_dedup(spark: SparkSession, source: str, target: str, checkpoint: str,
              max_files_per_trigger: int | None = None) -> None:
    """Append de-duplicated transfers to a Parquet table."""
    _write_new(transfer_stream(spark, source, max_files_per_trigger), target, checkpoint,
               lambda fresh: fresh)


def transaction_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Process all arrived transfers exactly once and return the de-duplicated table."""
    source = table_path(root, "transactions")
    base = _location(spark, "dedup", source)
    run_dedup(spark, source, f"{base}/table", f"{base}/checkpoint")
    return spark.read.schema(SCHEMAS["transactions"]).parquet(f"{base}/table").drop("batch_id")


def hourly_counts(batch: DataFrame) -> DataFrame:
    return batch.groupBy("step", F.upper(F.trim("type")).alias("type")).agg(
        F.count(F.lit(1)).alias("n_transfers"), F.sum("amount").alias("total_amount"),
        F.sum("isFraud").cast("long").alias("n_fraud"),
        F.sum("isFlaggedFraud").cast("long").alias("n_flagged"))


def run_hourly(spark: SparkSession, source: str, deltas: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Totals of each micro-batch by (step, type); late rows add to their own event hour in
    whichever batch they arrive."""
    _write_new(transfer_stream(spark, source, max_files_per_trigger), deltas, checkpoint,
               hourly_counts)


def hourly_totals(spark: SparkSession, deltas: str) -> DataFrame:
    d = spark.read.parquet(deltas)
    return d.groupBy("step", "type").agg(
        F.sum("n_transfers").cast("long").alias("n_transfers"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("n_fraud").cast("long").alias("n_fraud"),
        F.sum("n_flagged").cast("long").alias("n_flagged"))


def hourly_transfer_stream(spark: SparkSession, root: str) -> DataFrame:
    source = table_path(root, "transactions")
    base = _location(spark, "hourly", source)
    run_hourly(spark, source, f"{base}/deltas", f"{base}/checkpoint")
    return hourly_totals(spark, f"{base}/deltas")


def run_scoring(spark: SparkSession, model: PipelineModel, source: str, target: str,
                checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Score each new delivery with a loaded model and append (txn_id, probability, prediction)."""
    def scores(fresh: DataFrame) -> DataFrame:
        prob = first_probability("probability")
        return model.transform(fresh).select("txn_id", prob.alias("probability"),
                                             (prob >= 0.5).cast("int").alias("prediction"))
    _write_new(transfer_stream(spark, source, max_files_per_trigger), target, checkpoint, scores)


def stream_fraud_scoring(spark: SparkSession, root: str) -> DataFrame:
    from ..plans.transfers import load_fraud_model
    model = load_fraud_model(spark, root)
    source = table_path(root, "transactions")
    base = _location(spark, "scoring", source)
    run_scoring(spark, model, source, f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table").drop("batch_id")
