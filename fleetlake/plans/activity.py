"""Active users as late events settle, session lengths, and what players were like when they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import MONEY_SUM, count_if, folded_lower, folded_upper, utc_date
from fleetlake.operators.asof import latest_before
from fleetlake.operators.medians import medians
from fleetlake.sources.logs import GameLogs

MICROS = 1_000_000


def settling_counts(sessions: DataFrame) -> DataFrame:
    """Per activity date: users known by its end, all users, and the date by which all of them were known."""
    known = sessions.groupBy(utc_date("event_timestamp").alias("activity_date"), "user_id").agg(
        F.min(utc_date("collect_inserted_timestamp")).alias("known"))
    named = F.col("user_id").isNotNull()
    return known.groupBy("activity_date").agg(
        count_if(named & (F.col("known") <= F.col("activity_date"))).alias("first_users"),
        count_if(named).alias("final_users"), F.max(F.when(named, F.col("known"))).alias("settled_date"))


def session_lengths(sessions: DataFrame, battles: DataFrame, ships: DataFrame) -> DataFrame:
    """Per session and user: the start, and ``length`` in microseconds up to the last battle or ship transaction.

    Purchases can be logged days later, so they don't tell when a session ended.
    """
    pair = ["session_id", "user_id"]
    named = F.col("session_id").isNotNull() & F.col("user_id").isNotNull()
    began = sessions.where(named).groupBy(*pair).agg(F.min("event_timestamp").alias("started_at"))
    played = battles.select(*pair, "event_timestamp").unionByName(ships.select(*pair, "event_timestamp")).where(named).groupBy(
        *pair).agg(F.max("event_timestamp").alias("played_at"))
    length = F.unix_micros("played_at") - F.unix_micros("started_at")
    return began.join(played, pair, "left").select(*pair, "started_at", F.greatest(length, F.lit(0)).alias("length"))


def daily_lengths(lengths: DataFrame) -> DataFrame:
    """Per start date: sessions, those with play, and their average and median length in seconds."""
    dated = lengths.select(utc_date("started_at").alias("session_date"), "length")
    daily = dated.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("session_count"), count_if(F.col("length") > 0).alias("played_session_count"),
        (F.avg("length") / MICROS).alias("average_length_seconds"))
    return daily.join(medians(dated, "session_date", "length", MICROS), "session_date").select(
        *daily.columns, (F.col("median") / MICROS).alias("median_length_seconds"))


def states_at_purchase(purchases: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each purchase with the player's level and spender flag from their latest session start up to then."""
    bought = purchases.select("event_uuid", "user_id", "event_timestamp", "usd_cost").dropDuplicates(["event_uuid"])
    states = sessions.select("user_id", "event_timestamp", "event_uuid", "collect_inserted_timestamp", "user_level", "user_is_spender")
    found = latest_before(bought, states, "user_id", "event_timestamp", ["event_uuid", "collect_inserted_timestamp"])
    return found.select("event_uuid", "user_id", F.col("event_timestamp").alias("purchased_at"), "usd_cost",
                        F.col("state.event_timestamp").alias("state_since"), "state.user_level", "state.user_is_spender")


def subtotals(purchases: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue of every country, platform and product, with all subtotals.

    The ``all_*`` flags tell a sum over all values from purchases that have none.
    """
    by = {"country": folded_upper("payment_country"), "platform": folded_lower("platform"), "product_name": F.col("product_name")}
    bought = purchases.dropDuplicates(["event_uuid"]).groupBy("user_id", *[c.alias(name) for name, c in by.items()]).agg(
        F.count(F.lit(1)).alias("n"), F.sum("usd_cost").alias("cost"))
    total = lambda name, flag: (F.grouping(name) == 1).alias(flag)
    return bought.cube(*by).agg(
        total("country", "all_countries"), total("platform", "all_platforms"), total("product_name", "all_products"),
        F.sum("n").alias("purchase_count"), F.count_distinct("user_id").alias("buyer_count"),
        F.sum("cost").cast(MONEY_SUM).alias("revenue")).select(
        "all_countries", "all_platforms", "all_products", *by, "purchase_count", "buyer_count", "revenue")


# Queries over a source directory.

def active_users_settling(spark: SparkSession, source_dir: str) -> DataFrame:
    return settling_counts(GameLogs(spark, source_dir).sessions)


def session_length_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return daily_lengths(session_lengths(logs.sessions, logs.battles, logs.ships))


def purchase_player_state(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return states_at_purchase(logs.purchases, logs.sessions)


def revenue_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    return subtotals(GameLogs(spark, source_dir).purchases)
