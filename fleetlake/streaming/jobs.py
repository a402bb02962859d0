"""Structured Streaming jobs over the game logs.

Each job reads a log as a file stream (every Parquet file that lands in the
source folder under the log's name), checkpoints its progress, and runs with
``availableNow``: it processes everything that has arrived, in micro-batches,
and stops. Started again, it resumes from its checkpoint and processes only
new files, so a daily schedule and a restarted run give the same final table.

Exactly-once output comes from the sinks: per-batch directories overwritten by
batch id (a replayed batch rewrites itself), or versioned snapshots published
through the table store's commit log.

Deduplication state for "however late" repeats is unbounded by definition;
on a cluster, run these with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import MONEY_SUM, utc_date
from fleetlake.operators.merge import earliest_delivery, insert_new_events, read_merged
from fleetlake.sources.schemas import LOG_SCHEMAS
from fleetlake.sources.tables import TableStore, default_root, read_if_exists

INGEST_COLUMNS = ["event_uuid", "event_id", "event_timestamp", "collect_inserted_timestamp",
                  "user_id", "session_id", "multiplayer_battle_id"]
LATE_CUTOFF = "INTERVAL 48 HOURS"
PLAY_COLUMNS = ["event_uuid", "user_id", "event_timestamp", "collect_inserted_timestamp", "multiplayer_battle_mode"]
#: A purchase follows a battle if it comes within so many minutes.
FOLLOWS_WITHIN = 30
#: How far behind the newest event the join waits: the lateness cut-off, and device clocks up to 3 days ahead.
BATTLES_WAIT, PURCHASES_WAIT = "5 days", "1 hour"
#: Repeated deliveries of a battle are looked for among those collected so long before.
REPEATS_WITHIN = "INTERVAL 14 DAYS"


def log_stream(spark: SparkSession, source_dir: str, name: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the log's Parquet files in ``source_dir`` (``<name>*.parquet``)."""
    reader = spark.readStream.schema(LOG_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")


def _run(stream: DataFrame, process, checkpoint: str, output_mode: str = "append") -> None:
    query = (stream.writeStream.foreachBatch(process).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _home(spark: SparkSession, source_dir: str, root: str | None, name: str) -> str:
    return f"{(root or default_root(spark, source_dir)).rstrip('/')}/streams/{name}"


def ingest_battles(spark: SparkSession, source_dir: str, root: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Append-only battles table with one row per event: its earliest delivery."""
    home = _home(spark, source_dir, root, "battle_ingest")
    table = f"{home}/table"

    def process(batch: DataFrame, batch_id: int) -> None:
        insert_new_events(batch.sparkSession, table, batch, batch_id, INGEST_COLUMNS)

    _run(log_stream(spark, source_dir, "battles", max_files_per_trigger), process, f"{home}/_checkpoint")
    try:
        return read_merged(spark, table, INGEST_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMAS["battles"]).select(*INGEST_COLUMNS)


def hourly_battles(spark: SparkSession, source_dir: str, root: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct battles per event hour and battle mode, ignoring deliveries over 48 hours late.

    The lateness rule looks at each delivery alone, so it does not depend on
    batch boundaries. Repeats are dropped by a stateful de-duplication on
    (event id, hour, mode), so an event counts once in each group it names, and the hourly counts are kept in complete mode: each batch
    publishes the whole (hours x modes) table as a new committed version.
    """
    home = _home(spark, source_dir, root, "hourly_battles")
    store = TableStore(spark, home)
    stream = (log_stream(spark, source_dir, "battles", max_files_per_trigger)
              .where(F.col("collect_inserted_timestamp")
                     <= F.col("event_timestamp") + F.expr(LATE_CUTOFF))
              .withColumn("hour", F.date_trunc("hour", "event_timestamp"))
              .dropDuplicates(["event_uuid", "hour", "multiplayer_battle_mode"])
              .groupBy(F.window("event_timestamp", "1 hour"), "multiplayer_battle_mode")
              .agg(F.count(F.lit(1)).alias("battle_count")))

    def process(batch: DataFrame, batch_id: int) -> None:
        snapshot = batch.select(F.col("window.start").alias("window_start"),
                                F.col("window.end").alias("window_end"),
                                "multiplayer_battle_mode", "battle_count")
        store.write(snapshot, "result", "hourly_battles", f"{batch_id:09d}", resume=False)

    _run(stream, process, f"{home}/_checkpoint", "complete")
    try:
        return TableStore(spark, home).read("result", "hourly_battles")
    except LookupError:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, "
                                         "multiplayer_battle_mode string, battle_count bigint")


def daily_revenue(spark: SparkSession, source_dir: str, root: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Per event date: distinct purchases, distinct buyers and once-counted revenue, kept current.

    Each batch stores its new purchases (those no earlier batch stored, found
    among the same dates only: repeated deliveries of a purchase are copies, so
    they share its date) and recomputes just the dates it touched.
    """
    home = _home(spark, source_dir, root, "daily_revenue")
    seen, result = f"{home}/purchases", f"{home}/daily"

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        events = (batch.groupBy("event_uuid")
                  .agg(F.first("user_id", ignorenulls=True).alias("user_id"),
                       F.max("usd_cost").alias("usd_cost"), F.min("event_timestamp").alias("ts"))
                  .select("event_uuid", "user_id", "usd_cost", utc_date("ts").alias("event_date")))
        dates = [r[0] for r in events.select("event_date").distinct().collect()]
        if not dates:
            return
        prior = read_if_exists(session, seen)
        if prior is not None:
            prior = prior.where(F.col("event_date").isin(dates) & (F.col("batch_id") < F.lit(batch_id)))
            events = events.join(prior.select("event_uuid"), "event_uuid", "left_anti")
        (events.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "batch_id").parquet(seen))
        touched = session.read.parquet(seen).where(F.col("event_date").isin(dates))
        daily = touched.groupBy("event_date").agg(
            F.count_distinct("event_uuid").alias("purchase_count"),
            F.count_distinct("user_id").alias("buyer_count"),
            F.sum("usd_cost").cast(MONEY_SUM).alias("revenue"))
        (daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date").parquet(result))

    _run(log_stream(spark, source_dir, "iap_purchases", max_files_per_trigger), process,
         f"{home}/_checkpoint")
    try:
        return spark.read.parquet(result).select("event_date", "purchase_count", "buyer_count", "revenue")
    except AnalysisException:
        return spark.createDataFrame([], "event_date date, purchase_count bigint, buyer_count bigint, "
                                         "revenue decimal(28,2)")


def _accept_battles(spark: SparkSession, source_dir: str, home: str, max_files_per_trigger: int | None) -> str:
    """Store each battle's earliest delivery that isn't too late, and per batch how many were; returns the table's path."""
    table = f"{home}/battles"

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        in_time = F.col("collect_inserted_timestamp") <= F.col("event_timestamp") + F.expr(LATE_CUTOFF)
        late = batch.agg(F.count(F.when(~in_time, 1)).alias("too_late"))
        late.write.mode("overwrite").parquet(f"{home}/late/batch_id={batch_id}")
        rows = earliest_delivery(batch.where(in_time), PLAY_COLUMNS)
        since = batch.agg(F.min("collect_inserted_timestamp") - F.expr(REPEATS_WITHIN)).first()[0]
        prior = read_if_exists(session, table)
        if prior is not None and since is not None:
            known = prior.where((F.col("batch_id") < batch_id) & (F.col("collect_inserted_timestamp") >= F.lit(since)))
            rows = rows.join(known.select("event_uuid"), "event_uuid", "left_anti")
        rows.select(*PLAY_COLUMNS).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    _run(log_stream(spark, source_dir, "battles", max_files_per_trigger), process, f"{home}/_battles_checkpoint")
    return table


def purchases_after_battles(spark: SparkSession, source_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Each purchase with the battles that its player started in the 30 minutes before.

    Battles are first reduced to their earliest delivery. Both streams are then joined by player and half hour,
    so that a very active player is spread over tasks. Watermarks let the join forget events that
    nothing can follow any more. :func:`too_late_battles` tells how many deliveries were ignored.
    """
    home = _home(spark, source_dir, root, "purchases_after_battles")
    table, result = _accept_battles(spark, source_dir, home, max_files_per_trigger), f"{home}/result"
    half_hour = lambda ts: F.floor(F.unix_seconds(ts) / (60 * FOLLOWS_WITHIN))
    schema = spark.createDataFrame([], LOG_SCHEMAS["battles"]).select(*PLAY_COLUMNS).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    battles = reader.parquet(f"{table}/batch_id=*").where("user_id is not null").select(
        F.col("event_uuid").alias("battle_uuid"), F.col("user_id").alias("player"),
        F.col("event_timestamp").alias("battle_started_at"), "multiplayer_battle_mode",
        half_hour("event_timestamp").alias("battle_slot")).withWatermark("battle_started_at", BATTLES_WAIT)
    bought = log_stream(spark, source_dir, "iap_purchases", max_files_per_trigger).where("user_id is not null").select(
        F.col("event_uuid").alias("purchase_uuid"), "user_id", F.col("event_timestamp").alias("purchased_at"), "usd_cost")
    # Copies of a purchase share its time, so they come close together.
    bought = bought.withWatermark("purchased_at", PURCHASES_WAIT).dropDuplicates(["purchase_uuid", "purchased_at"])
    slot = half_hour("purchased_at")
    bought = bought.withColumn("slot", F.explode(F.array(slot, slot - 1)))
    follows = F.expr(f"purchased_at >= battle_started_at AND purchased_at <= battle_started_at + INTERVAL {FOLLOWS_WITHIN} MINUTES")
    pairs = bought.join(battles, (F.col("user_id") == F.col("player")) & (F.col("slot") == F.col("battle_slot")) & follows)
    columns = ["purchase_uuid", "battle_uuid", "user_id", "purchased_at", "battle_started_at", "usd_cost", "multiplayer_battle_mode"]
    query = (pairs.select(*columns).writeStream.format("parquet").option("path", result)
             .option("checkpointLocation", f"{home}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(pairs.select(*columns).schema).parquet(result)


def too_late_battles(spark: SparkSession, source_dir: str, root: str | None = None) -> int:
    """How many battle deliveries :func:`purchases_after_battles` has ignored so far."""
    late = read_if_exists(spark, f"{_home(spark, source_dir, root, 'purchases_after_battles')}/late")
    return 0 if late is None else late.agg(F.sum("too_late")).first()[0]


# Queries over a source directory.

def streaming_battle_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_battles(spark, source_dir)


def streaming_hourly_battles(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_battles(spark, source_dir)


def streaming_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_revenue(spark, source_dir)


def streaming_purchases_after_battle(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchases_after_battles(spark, source_dir)
