"""Durable stores: an append-only trial log and a completion-marked dataset cache.

Both live on the shared work folder. A trial log is a Parquet dataset to which every finished
trial is appended as its own file, so a stopped search loses at most the trial in flight and a
restart can skip what is done with an anti join. Cached datasets are written to a fresh folder and
published by a ``_SUCCESS`` marker; a folder without the marker is an interrupted write and is
rebuilt.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class TrialLog:
    """Append-only log of search trials at ``path`` (one Parquet file per append).

    Any number of searches, on any machines, can append at once: each writes its rows aside and then renames
    the finished file into the log under a name of its own.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def append(self, rows: list[tuple]) -> None:
        """Publish ``rows`` together: readers see all of them or none."""
        if not rows:
            return
        name = uuid.uuid4().hex
        aside = f"{self.path}/_writing-{name}"  # readers skip names that begin with an underscore
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(aside)
        fs, folder = hadoop_fs(self.spark, aside)
        written, = [f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-")]
        if not fs.rename(written, hadoop_fs(self.spark, f"{self.path}/{name}.parquet")[1]):
            raise OSError(f"could not publish {written} in {self.path}")
        fs.delete(folder, True)

    def read(self) -> DataFrame:
        """All rows logged so far; none if nothing was. A damaged log raises an error."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def cached_dataset(spark: SparkSession, location: str, build: Callable[[], DataFrame],
                   force: bool = False) -> tuple[DataFrame, bool]:
    """Return the dataset stored at ``location`` if complete, else build, store and return it.

    The second value says whether it was rebuilt. Writes go to a new versioned folder and the
    pointer file ``CURRENT`` is replaced only after Spark's ``_SUCCESS`` marker exists, so an
    interrupted run never leaves a half-written copy that looks complete.
    """
    pointer = f"{location.rstrip('/')}/CURRENT"
    if not force and exists(spark, pointer):
        version = spark.read.text(pointer).first()
        if version is not None:
            target = f"{location.rstrip('/')}/{version[0].strip()}"
            if exists(spark, f"{target}/_SUCCESS"):
                return spark.read.parquet(target), False
    version = uuid.uuid4().hex
    target = f"{location.rstrip('/')}/{version}"
    build().write.mode("error").parquet(target)
    spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("overwrite") \
        .text(pointer)
    return spark.read.parquet(target), True
