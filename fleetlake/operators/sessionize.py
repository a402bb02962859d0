"""Gap-based sessionisation that stays parallel for a user with a huge history.

A plain ``lag`` over ``Window.partitionBy(user)`` sorts each user's whole
history in one task; a bot account with a tenth of all battles would then run
in a single task. Here events are split into (user, hour) slices. Breaks
inside a slice come from a window over that slice only. Whether a slice's
first event starts a session needs only the previous slice's last timestamp.
Which session a continuing slice belongs to is the latest break before it.
Both are found by windows over one row per (user, slice), a few hundred rows
per user per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_MINUTE = 60_000_000


def sessionize(events: DataFrame, user: str, ts: str, gap_minutes: int = 30,
               slice_minutes: int = 60) -> DataFrame:
    """Assign each event the start of its activity session.

    A session continues while each next event starts less than ``gap_minutes``
    after the previous one. Returns the input columns plus ``session_start``.
    Events of one user at the same instant belong to the same session.
    """
    gap = gap_minutes * _MICROS_PER_MINUTE
    micros = F.unix_micros(F.col(ts))
    e = events.withColumn("_us", micros).withColumn(
        "_slice", F.floor(F.col("_us") / F.lit(slice_minutes * _MICROS_PER_MINUTE)))
    in_slice = Window.partitionBy(user, "_slice").orderBy("_us")
    e = e.withColumn("_prev", F.lag("_us").over(in_slice))
    # Break inside the slice: the gap to the previous event of the slice is large enough.
    e = e.withColumn("_break", F.col("_prev").isNotNull() & (F.col("_us") - F.col("_prev") >= gap))

    slices = e.groupBy(user, "_slice").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"),
        F.max(F.when(F.col("_break"), F.col("_us"))).alias("_last_break"))
    by_slice = Window.partitionBy(user).orderBy("_slice")
    slices = slices.withColumn("_prev_last", F.lag("_last").over(by_slice))
    starts_new = F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") >= gap)
    slices = slices.withColumn("_open_start", F.when(starts_new, F.col("_first")))
    # The session in progress at the end of each slice starts at its last break,
    # at its first event when that starts a session, or earlier.
    tail = F.coalesce(F.col("_last_break"), F.col("_open_start"))
    upto = by_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = slices.withColumn("_tail", F.last(tail, ignorenulls=True).over(upto))
    slices = slices.withColumn("_inherited", F.coalesce(
        F.col("_open_start"), F.lag("_tail").over(by_slice)))

    e = e.join(slices.select(user, "_slice", "_inherited"), [user, "_slice"])
    # A range frame takes in every event at the same instant, so ties never
    # depend on the order in which the window sees them.
    run = in_slice.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = F.max(F.when(F.col("_break"), F.col("_us"))).over(run)
    start_us = F.coalesce(local, F.col("_inherited"))
    return (e.withColumn("session_start", F.timestamp_micros(start_us))
            .drop("_us", "_slice", "_prev", "_break", "_inherited"))


def activity_sessions(events: DataFrame, user: str, ts: str, gap_minutes: int = 30) -> DataFrame:
    """One row per activity session: start, end (last event plus the gap) and event count."""
    s = sessionize(events, user, ts, gap_minutes)
    return (s.groupBy(user, "session_start")
            .agg(F.max(ts).alias("_last"), F.count(F.lit(1)).alias("battle_count"))
            .select(user, "session_start",
                    (F.col("_last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
                    "battle_count"))
