"""Removal of repeated deliveries.

The collector delivers about one event in a hundred twice: as an exact copy or
re-sent later with a new arrival time. Keeping the earliest delivery per event
is a ``row_number`` over the event id, ordered by arrival time and then by every
other column, so the result is the same whatever the row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_events(df: DataFrame, keys: list[str] | str = "event_uuid",
                       order_by: list[str] | str | None = "collect_inserted_timestamp") -> DataFrame:
    """One row per ``keys``: the delivery first in ``order_by`` (NULLs last).

    Deliveries that tie on ``order_by`` are copies, so any of them will do; a
    hash of the whole row breaks such ties deterministically without sorting on
    every column. Applying it twice changes nothing.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [] if order_by is None else ([order_by] if isinstance(order_by, str) else list(order_by))
    order = [c for c in order if c in df.columns]
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order], row_hash)
    return (
        df.withColumn("_delivery", F.row_number().over(w))
        .where(F.col("_delivery") == 1)
        .drop("_delivery")
    )


def distinct_events(df: DataFrame, columns: list[str], key: str = "event_uuid") -> DataFrame:
    """One row per event id with the given columns, for logs whose copies agree on them.

    A plain aggregate (``min`` per column) instead of a window: it is partially
    aggregated before the shuffle, so repeated deliveries collapse map-side.
    """
    cols = [c for c in columns if c != key]
    return df.groupBy(key).agg(*[F.min(c).alias(c) for c in cols])
