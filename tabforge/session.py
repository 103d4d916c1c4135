"""Session helpers: a configured SparkSession and the shared work folder.

Durable intermediate results (checkpoints, side-output tables, saved models, trial logs and
stream checkpoints) live under the folder that the cluster names in ``spark.checkpoint.dir``.
The setting is read from the session; only a local session without it gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_WORK: dict[int, str] = {}


def build_session(app: str = "tabforge", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution, UTC time and Arrow transfer switched on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh private folder (for tests and
    notebooks); on a cluster the setting is required, since a machine-local folder would not be
    visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(spark.sparkContext)
    if key not in _LOCAL_WORK:
        _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="tabforge-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_WORK[key], "checkpoints"))
    return _LOCAL_WORK[key]


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the work folder, for named side outputs (overwritten on each run)."""
    return "/".join([work_dir(spark), "tabforge", *parts])


def data_tag(spark: SparkSession, root: str) -> str:
    """Short tag of a data folder's files, sizes and times, so stored models, logs and caches built
    from one state of the tables are never reused for another."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(root))
    state = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]
    return f"{(state or 0) % (1 << 64):016x}"


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the work folder, for one run's scratch tables."""
    return output_path(spark, *parts, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint so iterative plans stay short.

    Reliable checkpoints survive the loss of executors, unlike local checkpoints.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under a fresh folder of the work folder and read back.

    Unlike a checkpoint it computes ``df`` only once, and later reads skip unused columns.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
