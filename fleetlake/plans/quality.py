"""Data quality of the raw logs: repeated deliveries, validation rules, quarantine.

Also the two queries that need an operator of their own: activity sessions
(gap-based sessionisation) and co-play communities (connected components).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import as_date, count_if, join_key
from fleetlake.operators.components import connected_components
from fleetlake.operators.dedup import deduplicate_events as drop_repeats
from fleetlake.operators.sessionize import activity_sessions
from fleetlake.sources.logs import GameLogs, missing_columns, read_log
from fleetlake.sources.schemas import LOG_NAMES, LOG_SCHEMAS
from fleetlake.sources.tables import TableStore, default_root

LATE_AFTER = "INTERVAL 24 HOURS"
KEYED_LOGS = ("logins", "battles", "iap_purchases", "ship_transactions")


def _after_as_of(as_of):
    nxt = as_date(as_of) + dt.timedelta(days=1)
    return F.col("event_timestamp") >= F.lit(dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=dt.timezone.utc))


def _late():
    return F.col("collect_inserted_timestamp") > F.col("event_timestamp") + F.expr(LATE_AFTER)


def delivery_profile(df: DataFrame, source: str) -> DataFrame:
    """Rows, distinct rows, distinct events and late arrivals of one log, as one row.

    Rows are told apart by their event id, their NULL pattern and two
    independent hashes of all columns (96 bits), so the shuffle carries a few
    bytes per row instead of whole rows with kilobyte-long text. Two different
    deliveries of one event would have to collide in both hashes to be merged.
    """
    has_collect = "collect_inserted_timestamp" in df.columns
    cols = [F.col(c) for c in df.columns]
    # Spark's hashes skip NULL columns, so the NULL pattern is part of the key too.
    nulls = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    keyed = df.select("event_uuid", F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2"),
                      nulls.alias("_nulls"), (_late() if has_collect else F.lit(False)).alias("_is_late"))
    distinct_rows = keyed.groupBy("event_uuid", "_h1", "_h2", "_nulls").agg(
        count_if(F.col("_is_late")).alias("_late"), F.count(F.lit(1)).alias("_n"))
    # One pass: distinct rows grouped again by event id.
    per_event = distinct_rows.groupBy("event_uuid").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"), F.sum("_late").alias("_late"))
    return per_event.agg(
        F.lit(source).alias("source"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("event_count"),
        F.coalesce(F.sum("_rows") - F.sum("_distinct"), F.lit(0)).cast("bigint").alias("exact_copy_count"),
        F.coalesce(F.sum("_distinct") - F.count(F.lit(1)), F.lit(0)).cast("bigint").alias("redelivery_count"),
        F.coalesce(F.sum("_late"), F.lit(0)).cast("bigint").alias("late_count"))


def session_keys(sessions: DataFrame) -> DataFrame:
    return (sessions.select(join_key("session_id", "user_id").alias("join_key"))
            .where(F.col("join_key").isNotNull()).distinct())


def rule_counts(df: DataFrame, source: str, as_of) -> DataFrame:
    """Violations of each rule that a row of ``source`` can break by itself: ``source, rule, violation_count``."""
    rules = [("null_user_id", F.col("user_id").isNull())]
    if source != "registrations":
        rules.append(("null_session_id", F.col("session_id").isNull()))
    rules.append(("future_event", _after_as_of(as_of)))
    if "collect_inserted_timestamp" in df.columns:
        rules.append(("late_arrival", _late()))
    aggs = [count_if(cond).alias(name) for name, cond in rules]
    aggs += [F.count(F.lit(1)).alias("_rows"), F.count_distinct("event_uuid").alias("_events")]
    names = [n for n, _ in rules] + ["repeated_delivery"]
    stacked = ", ".join(f"'{n}', {n}" for n in names)
    return (df.agg(*aggs).withColumn("repeated_delivery", F.col("_rows") - F.col("_events"))
            .select(F.lit(source).alias("source"),
                    F.expr(f"stack({len(names)}, {stacked}) AS (rule, violation_count)"))
            .withColumn("violation_count", F.col("violation_count").cast("bigint")))


def orphan_counts(df: DataFrame, source: str, keys: DataFrame) -> DataFrame:
    """Rows of ``source`` whose session isn't among ``keys``, in the form of :func:`rule_counts`.

    Rows are counted by session before the join, so a session with many events is a single row in it.
    """
    per_key = df.select(join_key("session_id", "user_id").alias("join_key")).where(
        F.col("join_key").isNotNull()).groupBy("join_key").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.join(keys, "join_key", "left_anti").agg(
        F.lit(source).alias("source"), F.lit("orphan_session").alias("rule"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violation_count"))


def quarantine_reason(df: DataFrame, source: str, keys: DataFrame, as_of) -> DataFrame:
    """The log with ``quarantine_reason``: the first rule that makes the row unusable, else NULL."""
    d = df.withColumn("_jk", join_key("session_id", "user_id"))
    orphan = F.lit(False)
    if source != "session_starts":
        d = d.join(keys.select(F.col("join_key").alias("_jk"), F.lit(True).alias("_known")), "_jk", "left")
        orphan = F.col("_known").isNull()
    reason = (F.when(F.col("user_id").isNull(), "null_user_id")
              .when(F.col("session_id").isNull(), "null_session_id")
              .when(_after_as_of(as_of), "future_event")
              .when(orphan, "orphan_session"))
    return d.withColumn("quarantine_reason", reason).drop("_jk", "_known")


def split_quarantine(spark: SparkSession, source_dir: str, store: TableStore, as_of) -> DataFrame:
    """Write each log's accepted rows and one quarantine table; return the quarantine."""
    run = as_date(as_of).isoformat()
    # The session keys are read by every log's check: write them once.
    rec = store.write(session_keys(read_log(spark, source_dir, "session_starts")), "quarantine_work",
                      "session_keys", run)
    keys = spark.read.parquet(rec["path"])
    accepted, quarantined = [], []
    for name in ("session_starts", "logins", "battles", "iap_purchases", "ship_transactions"):
        tagged = quarantine_reason(read_log(spark, source_dir, name), name, keys, as_of)
        cols = LOG_SCHEMAS[name].names
        accepted.append((tagged.where(F.col("quarantine_reason").isNull()).select(*cols), "accepted", name))
        quarantined.append(tagged.where(F.col("quarantine_reason").isNotNull())
                           .select(F.lit(name).alias("source"), "quarantine_reason", *cols))
    q = quarantined[0]
    for part in quarantined[1:]:
        q = q.unionByName(part, allowMissingColumns=True)
    recs = store.write_all(accepted + [(q, "quarantine", "quarantined_events")], run)
    return (spark.read.parquet(recs[("quarantine", "quarantined_events")]["path"])
            .select("source", "event_uuid", F.col("quarantine_reason").alias("reason")).distinct())


# Queries over a source directory.

def deduplicate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Battles with repeated deliveries removed: the earliest delivery of each event."""
    return drop_repeats(GameLogs(spark, source_dir).battles, "event_uuid", "collect_inserted_timestamp")


def delivery_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    parts = [delivery_profile(logs.log(n), n) for n in LOG_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_raw_logs(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Count every rule's violations in every log. A log that lacks declared columns is an error."""
    if missing := {n: gone for n in LOG_NAMES if (gone := missing_columns(spark, source_dir, n))}:
        raise ValueError(f"declared columns are missing: {missing}")
    logs = GameLogs(spark, source_dir)
    keys = session_keys(logs.sessions)
    parts = [rule_counts(logs.log(n), n, as_of) for n in LOG_NAMES]
    parts += [orphan_counts(logs.log(n), n, keys) for n in KEYED_LOGS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_bad_events(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    store = TableStore(spark, root or default_root(spark, source_dir), source_dir)
    return split_quarantine(spark, source_dir, store, as_of)


def player_activity_sessions(spark: SparkSession, source_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Battles per player grouped into sessions split by gaps of ``gap_minutes`` or more."""
    b = GameLogs(spark, source_dir).battles.where(F.col("user_id").isNotNull())
    earliest = (b.groupBy("event_uuid")
                .agg(F.min_by(F.struct("user_id", "event_timestamp"), "collect_inserted_timestamp").alias("e"))
                .select("e.user_id", "e.event_timestamp"))
    return activity_sessions(earliest, "user_id", "event_timestamp", gap_minutes)


def co_play_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players grouped into communities linked by shared matches."""
    b = GameLogs(spark, source_dir).battles
    return connected_components(b.select("user_id", "multiplayer_battle_id"), "user_id",
                                "multiplayer_battle_id")
