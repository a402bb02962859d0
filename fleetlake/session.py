"""Recommended Spark settings for running the pipeline.

These are settings, not requirements: every query is correct under any
session time zone and with adaptive execution on or off. They make large runs
behave: adaptive execution coalesces small shuffle partitions and splits
skewed join partitions (one account plays a tenth of all battles), and the
RocksDB state store keeps the streams' unbounded de-duplication state off the
JVM heap.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def session(app_name: str = "fleetlake", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Whether all tasks run on the driver's own machine, so that its local folders are shared."""
    master = spark.conf.get("spark.master", "")
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that driver and executors share.

    That is the session's ``spark.checkpoint.dir``. A local session without one gets a temporary
    folder; on a cluster that would lose data with an executor, so there the setting is required.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="fleetlake-checkpoints-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared folder, where it outlives executors."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`saved`, but as Parquet: smaller, with columns that can be read alone.

    Spark knows the size of such a table when it plans a join, and so sends a small one to all tasks.
    """
    folder = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
