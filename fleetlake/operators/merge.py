"""Insert-if-absent merges keyed by event id, replay-safe per batch.

A keyed table is stored as one directory per batch (``batch_id=<n>``). A batch
inserts the earliest delivery of each event it carries, minus the events any
earlier batch already stored. Re-running batch ``n`` reads only batches before
``n`` and overwrites its own directory, so a replay after a failure (or a
rerun) stores exactly the same rows. No batch rewrites another's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.tables import read_if_exists


def earliest_delivery(df: DataFrame, columns: list[str], key: str = "event_uuid",
                      order: str = "collect_inserted_timestamp") -> DataFrame:
    """One row per ``key``: the given columns of the delivery first in ``order``."""
    cols = [c for c in columns if c != key]
    return (df.groupBy(key).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in cols]))


def stored_batches(spark: SparkSession, table_path: str) -> DataFrame | None:
    return read_if_exists(spark, table_path)


def insert_new_events(spark: SparkSession, table_path: str, batch: DataFrame, batch_id: int,
                      columns: list[str], key: str = "event_uuid",
                      order: str = "collect_inserted_timestamp") -> None:
    """Store the batch's events that no earlier batch stored, as batch ``batch_id``."""
    rows = earliest_delivery(batch, columns, key, order)
    prior = stored_batches(spark, table_path)
    if prior is not None and "batch_id" in prior.columns:
        known = prior.where(F.col("batch_id") < F.lit(batch_id)).select(key)
        rows = rows.join(known, key, "left_anti")
    rows.select(*columns).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")


def read_merged(spark: SparkSession, table_path: str, columns: list[str]) -> DataFrame:
    """The merged table: every stored batch, without the batch column."""
    return spark.read.parquet(table_path).select(*columns)
