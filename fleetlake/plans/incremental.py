"""Incremental maintenance of keyed tables from daily arrival batches.

Both jobs keep their tables by date and record in the table store's commit log what
each date was made from. A run redoes the dates whose source rows have changed, so a
rerun over unchanged logs writes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import utc_date
from fleetlake.operators.merge import earliest_delivery
from fleetlake.sources.logs import GameLogs
from fleetlake.sources.tables import TableStore, default_root

MERGE_COLUMNS = ["event_uuid", "event_id", "event_timestamp", "collect_inserted_timestamp",
                 "user_id", "session_id", "ship_name", "sc_amount"]


def _day_contents(log: DataFrame, day: Column) -> dict[str, str]:
    """For each day of the log, its number of rows and a checksum of them (one small row a day)."""
    mark = F.sum(F.pmod(F.xxhash64(*log.columns), F.lit(1_000_000_007)))
    days = log.groupBy(day.alias("d")).agg(F.count("*").alias("n"), mark.alias("mark")).where("d is not null")
    return {r["d"].isoformat(): f"{r['n']}-{r['mark']}" for r in days.collect()}


def _changed(contents: dict[str, str], stored: dict[str, dict]) -> list[str]:
    return sorted(d for d, now in contents.items() if d not in stored or stored[d]["input"] != now)


def merge_daily_arrivals(spark: SparkSession, log: DataFrame, store: TableStore, name: str,
                         columns: list[str]) -> DataFrame:
    """Merge a log's arrivals into a table that keeps each event's earliest delivery.

    The table is kept by arrival date. A run redoes, in one job, the dates from the
    first one on whose rows in the log differ from those merged before; days that
    the log no longer holds stay as they are.
    """
    day = utc_date("collect_inserted_timestamp")
    contents, stored = _day_contents(log, day), store.runs("merged", name)
    if changed := _changed(contents, stored):
        redo = [d for d in contents if d >= changed[0]]
        rows = earliest_delivery(log.where(day >= F.lit(changed[0]).cast("date")), columns)
        kept = store.read_runs({d: r for d, r in stored.items() if d not in redo}, "arrival_date")
        if kept is not None:
            rows = rows.join(kept.select("event_uuid"), "event_uuid", "left_anti")
        store.write_runs(rows.select(*columns, day.alias("arrival_date")), "merged", name, "arrival_date",
                         redo, changed[0], contents)
    merged = store.read_runs(store.runs("merged", name), "arrival_date")
    return log.select(*columns).limit(0) if merged is None else merged.select(*columns)


def maintain_profiles(spark: SparkSession, sessions: DataFrame, store: TableStore) -> DataFrame:
    """One profile row per user from stored parts: one per user, session id and event date.

    Only dates whose sessions changed since the last run are summarised again, late
    arrivals included; the profiles are then put together from the parts.
    """
    sessions = sessions.where(F.col("user_id").isNotNull())
    day = utc_date("event_timestamp")
    contents = _day_contents(sessions, day)
    if changed := _changed(contents, store.runs("profiles", "sessions")):
        # Latest by time, then event id; rows equal in both are ordered by arrival and
        # values, so the pick never depends on partitioning.
        latest = F.max(F.struct("event_timestamp", "event_uuid", "collect_inserted_timestamp",
                                "user_level", "platform", "user_is_spender"))
        dates = [dt.date.fromisoformat(d) for d in changed]
        parts = sessions.where(day.isin(dates)).groupBy("user_id", "session_id", day.alias("event_date")).agg(
            F.min("event_timestamp").alias("first_seen"), latest.alias("latest"))
        store.write_runs(parts, "profiles", "sessions", "event_date", changed, changed[0], contents)
    parts = store.read_runs(store.runs("profiles", "sessions"), "event_date")
    if parts is None:
        return spark.createDataFrame([], "user_id string, first_seen timestamp, last_seen timestamp, "
                                         "user_level bigint, platform string, user_is_spender boolean, "
                                         "session_count bigint")
    users = parts.groupBy("user_id").agg(F.min("first_seen").alias("first_seen"), F.max("latest").alias("latest"),
                                         F.count_distinct("session_id").alias("session_count"))
    return users.select("user_id", "first_seen", F.col("latest.event_timestamp").alias("last_seen"),
                        "latest.user_level", "latest.platform", "latest.user_is_spender", "session_count")


#: 2 to this power are the counters of a day's sketch. Estimates are then off by 0.8 % (one standard error).
SKETCH_SIZE = 14


def maintain_daily_sketches(sessions: DataFrame, store: TableStore) -> DataFrame:
    """One small summary of each date's players, from which any range of dates is counted.

    Only dates whose sessions changed since the last run are summarised again.
    """
    day = utc_date("event_timestamp")
    contents = _day_contents(sessions.select("user_id", "event_timestamp"), day)
    if changed := _changed(contents, store.runs("sketches", "active_users")):
        dates = [dt.date.fromisoformat(d) for d in changed]
        sketches = sessions.where(day.isin(dates)).groupBy(day.alias("activity_date")).agg(
            F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("players"))
        store.write_runs(sketches, "sketches", "active_users", "activity_date", changed, changed[0], contents)
    sketches = store.read_runs(store.runs("sketches", "active_users"), "activity_date")
    if sketches is None:
        return store.spark.createDataFrame([], "activity_date date, players binary")
    return sketches


def players_of_ranges(sketches: DataFrame) -> DataFrame:
    """The estimated number of different players of every range of dates, from the dates' sketches alone.

    For each first date, the sketches of the following dates are merged one after the other.
    """
    span = sketches.agg(F.min("activity_date").alias("lo"), F.max("activity_date").alias("hi")).where("lo is not null")
    starts = span.select(F.explode(F.sequence("lo", "hi")).alias("from_date"), "hi")
    ranges = starts.select("from_date", F.explode(F.sequence("from_date", "hi")).alias("to_date"))
    merged = F.expr("hll_sketch_estimate(hll_union_agg(players) over (partition by from_date order by to_date))")
    return ranges.join(sketches.withColumnRenamed("activity_date", "to_date"), "to_date", "left").select(
        "from_date", "to_date", F.coalesce(merged, F.lit(0)).cast("double").alias("estimated_users"))


# Queries over a source directory.

def incremental_event_merge(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    store = TableStore(spark, root or default_root(spark, source_dir))
    return merge_daily_arrivals(spark, GameLogs(spark, source_dir).ships, store,
                                "ship_transactions", MERGE_COLUMNS)


def user_profile_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    store = TableStore(spark, root or default_root(spark, source_dir))
    return maintain_profiles(spark, GameLogs(spark, source_dir).sessions, store)


def active_users_any_range(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    store = TableStore(spark, root or default_root(spark, source_dir))
    return players_of_ranges(maintain_daily_sketches(GameLogs(spark, source_dir).sessions, store))
