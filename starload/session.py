"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling, and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Session key remembering the local fallback folder of a session without a
# configured checkpoint folder.
LOCAL_ROOT_KEY = "starload.local.work.root"


def build_session(master: str = "local[*]", app: str = "starload", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library defaults; extra settings win."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.setdefault("spark.ui.showConsoleProgress", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_work_root(spark)
    return spark


def ensure_work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``, or else the checkpoint folder the
    application has set. Only a session whose master is local gets a fresh local folder
    when neither is there; on a cluster that is an error, as executors could not share it.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    root = spark.conf.get(LOCAL_ROOT_KEY, None) or context.getCheckpointDir()
    if not root:
        if not context.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="starload-")
        spark.conf.set(LOCAL_ROOT_KEY, root)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def new_folder(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{ensure_work_root(spark)}/{label}-{uuid.uuid4().hex}"


def store(df: DataFrame, label: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a result once to the shared folder and return it read back.

    Like a checkpoint this cuts the lineage and survives lost executors; the files also
    tell the optimizer the table's size, so it broadcasts only what is small.
    """
    path = new_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").partitionBy(*(partition_by or [])).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Write a small intermediate result once to the checkpoint folder and cut its
    lineage, so several lookups built from it do not re-read the large input."""
    ensure_work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def warehouse_dir(spark: SparkSession, input_dir: str, name: str = "warehouse") -> str:
    """A new folder for tables written from the inputs in ``input_dir``.

    Every call has its own, so an earlier result stays readable when a load runs again,
    and changed inputs never meet old partitions. Pass an explicit folder to the loads
    that should continue one.
    """
    tag = hashlib.sha1(os.path.abspath(input_dir).encode()).hexdigest()[:12]
    return new_folder(spark, f"{name}-{tag}")
