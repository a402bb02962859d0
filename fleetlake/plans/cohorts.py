"""Registration cohorts, funnels and true (once-per-event) revenue.

These are the figures the fact-based KPIs approximate: they read the logs
directly, count each event once per ``event_uuid`` and bound every window on
both sides (``in(n)`` is ``[as_of - n, as_of]``). A user's registration date is
the UTC date of their earliest registration row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import (
    MONEY_SUM, as_date, count_if, is_true, join_key, ratio, utc_date, within,
)
from fleetlake.plans.common import first_registration, registered_ids
from fleetlake.sources.logs import GameLogs


def _in(date_col: str, as_of, days: int):
    end = as_date(as_of)
    return F.col(date_col).between(F.lit(end - dt.timedelta(days=days)), F.lit(end))


def registered_user_counts(registrations: DataFrame, as_of, windows=(1, 7, 30)) -> DataFrame:
    """Distinct users whose registration date lies in ``in(n)``, one row per window."""
    regs = first_registration(registrations)
    counts = regs.agg(*[count_if(_in("reg_date", as_of, n)).alias(f"n{n}") for n in windows])
    pairs = ", ".join(f"{n}L, n{n}" for n in windows)
    return counts.select(F.expr(f"stack({len(windows)}, {pairs}) AS (window_days, registered_user_count)"))


def returning_spender_counts(sessions: DataFrame, registrations: DataFrame) -> DataFrame:
    """Users with sessions but no registration, and how many of them are flagged spenders."""
    users = (sessions.where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.max(is_true("user_is_spender").cast("int")).alias("spender")))
    returning = users.join(registered_ids(registrations), "user_id", "left_anti")
    return returning.agg(F.count(F.lit(1)).alias("returning_user_count"),
                         count_if(F.col("spender") == 1).alias("returning_spender_count"))


def cohort_activity(registrations: DataFrame, events: DataFrame, as_of, windows,
                    count_col: str, rate_col: str) -> DataFrame:
    """Share of users registered in ``in(n)`` with an event dated in ``in(n)``, per window.

    A user's latest event date not after ``as_of`` decides every window at once:
    the user has an event in ``in(n)`` exactly when that date is in it.
    """
    widest = max(windows)
    last = (events.where(within("event_timestamp", as_of, widest) & F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.max("event_timestamp").alias("_last"))
            .select("user_id", utc_date("_last").alias("last_date")))
    regs = first_registration(registrations).where(_in("reg_date", as_of, widest))
    joined = regs.join(last, "user_id", "left")
    aggs = []
    for n in windows:
        aggs += [count_if(_in("reg_date", as_of, n)).alias(f"u{n}"),
                 count_if(_in("reg_date", as_of, n) & _in("last_date", as_of, n)).alias(f"e{n}")]
    pairs = ", ".join(f"{n}L, u{n}, e{n}" for n in windows)
    return (joined.agg(*aggs)
            .select(F.expr(f"stack({len(windows)}, {pairs}) AS (window_days, new_user_count, {count_col})"))
            .withColumn(rate_col, ratio(count_col, "new_user_count")))


def pre_purchase_counts(registrations: DataFrame, purchases: DataFrame, battles: DataFrame,
                        logins: DataFrame) -> DataFrame:
    """Per registered buyer: battles and successful logins from registration to first purchase.

    Both ends are included and zeros are kept; events count once per
    ``event_uuid``. ``days_to_first_purchase`` is negative when the purchase
    came first (and then the counts are 0).
    """
    first_buy = (purchases.where(F.col("user_id").isNotNull()).groupBy("user_id")
                 .agg(F.min("event_timestamp").alias("_fp"))
                 .select("user_id", utc_date("_fp").alias("first_purchase_date")))
    bounds = first_registration(registrations).join(first_buy, "user_id")

    def events_between(df: DataFrame, name: str) -> DataFrame:
        ev = (df.where(F.col("user_id").isNotNull())
              .select("user_id", "event_uuid", utc_date("event_timestamp").alias("d")).distinct())
        return (ev.join(bounds.select("user_id", "reg_date", "first_purchase_date"), "user_id")
                .where(F.col("d").between(F.col("reg_date"), F.col("first_purchase_date")))
                .groupBy("user_id").agg(F.count_distinct("event_uuid").alias(name)))

    b = events_between(battles, "battle_count")
    lg = events_between(logins.where(F.col("login_successful") == F.lit(True)), "login_count")
    return (bounds.join(b, "user_id", "left").join(lg, "user_id", "left")
            .select("user_id",
                    F.coalesce("battle_count", F.lit(0)).cast("bigint").alias("battle_count"),
                    F.coalesce("login_count", F.lit(0)).cast("bigint").alias("login_count"),
                    F.datediff("first_purchase_date", "reg_date").cast("bigint")
                    .alias("days_to_first_purchase")))


def purchase_events(purchases: DataFrame) -> DataFrame:
    """One row per purchase ``event_uuid`` (repeated deliveries are copies)."""
    return (purchases.groupBy("event_uuid")
            .agg(F.first("user_id", ignorenulls=True).alias("user_id"),
                 F.min("event_timestamp").alias("event_timestamp"),
                 F.max("usd_cost").alias("usd_cost")))


def revenue_per_user_window(purchases: DataFrame, as_of, windows=(1, 7, 30)) -> DataFrame:
    """Plain revenue per user over each ``in(n)``, each purchase counted once.

    Every purchase is tagged with the windows it falls in (an ``explode`` of a
    short array), so all windows come out of one aggregation.
    """
    end = as_date(as_of)
    ev = purchase_events(purchases.where(within("event_timestamp", as_of, max(windows))))
    ev = ev.where(F.col("user_id").isNotNull()).withColumn("d", utc_date("event_timestamp"))
    tags = F.array(*[F.when(F.col("d") >= F.lit(end - dt.timedelta(days=n)), F.lit(n))
                     for n in windows])
    return (ev.select("user_id", "usd_cost", F.explode(tags).alias("window_days"))
            .where(F.col("window_days").isNotNull())
            .groupBy("window_days", "user_id")
            .agg(F.sum("usd_cost").cast(MONEY_SUM).alias("revenue"))
            .select(F.col("window_days").cast("bigint"), "user_id", "revenue"))


def daily_battles_after_registration(registrations: DataFrame, battles: DataFrame,
                                     horizons=(1, 3, 7, 14)) -> DataFrame:
    """Distinct battles per registered user and day offset, every offset of every horizon.

    The (user, horizon, offset) spine is generated per user by ``explode``, and
    the battle counts are joined onto it, so days without battles read 0.
    """
    regs = first_registration(registrations)
    widest = max(horizons)
    counts = (battles.where(F.col("user_id").isNotNull())
              .select("user_id", "event_id", utc_date("event_timestamp").alias("d"))
              .join(regs, "user_id")
              .withColumn("day_offset", F.datediff("d", "reg_date"))
              .where((F.col("day_offset") >= 0) & (F.col("day_offset") < widest))
              .groupBy("user_id", "day_offset")
              .agg(F.count_distinct("event_id").alias("battle_count")))
    spine = F.array(*[F.struct(F.lit(h).cast("bigint").alias("horizon_days"),
                               F.lit(o).alias("day_offset"))
                      for h in horizons for o in range(h)])
    grid = regs.select("user_id", F.inline(spine))
    return (grid.join(counts, ["user_id", "day_offset"], "left")
            .select("horizon_days", "user_id", F.col("day_offset").cast("bigint"),
                    F.coalesce("battle_count", F.lit(0)).cast("bigint").alias("battle_count")))


def battles_per_user_day(battles: DataFrame) -> DataFrame:
    """Distinct battle event ids per user and UTC date, over all battles."""
    return (battles.where(F.col("user_id").isNotNull())
            .groupBy("user_id", utc_date("event_timestamp").alias("event_date"))
            .agg(F.count_distinct("event_id").alias("battle_count")))


def ship_popularity(ships: DataFrame) -> DataFrame:
    """Purchases and sales per ship and day, each ranked within the day (ties share a rank).

    The rank window is partitioned by date, so each task ranks one day's ships.
    """
    per_ship = (ships.where(F.col("ship_name").isNotNull())
                .groupBy(utc_date("event_timestamp").alias("event_date"), "ship_name")
                .agg(F.count_distinct(F.when(F.col("sc_amount") < 0, F.col("event_uuid")))
                     .alias("purchase_count"),
                     F.count_distinct(F.when(F.col("sc_amount") > 0, F.col("event_uuid")))
                     .alias("sale_count")))
    day = Window.partitionBy("event_date")
    return per_ship.select(
        "event_date", "ship_name", "purchase_count", "sale_count",
        F.rank().over(day.orderBy(F.desc("purchase_count"))).cast("bigint").alias("purchase_rank"),
        F.rank().over(day.orderBy(F.desc("sale_count"))).cast("bigint").alias("sale_rank"))


def _keyed_events(df: DataFrame, kind: str, cost) -> DataFrame:
    return df.select(join_key("session_id", "user_id").alias("join_key"), F.lit(kind).alias("kind"),
                     "event_uuid", cost.cast("decimal(18,2)").alias("cost"))


def once_counted_arpu(sessions: DataFrame, purchases: DataFrame, as_of, windows=(1, 7, 30)) -> DataFrame:
    """Active users, once-counted revenue and revenue per active user over ``in(n)``.

    Users are distinct session users with a session dated in ``[as_of - n,
    as_of]``; revenue sums each purchase once (per ``event_uuid``) dated in the
    same window, NULL costs ignored. Unlike ``arpu_*``, nothing fans out and the
    window is closed on both sides.
    """
    widest = max(windows)
    users = (sessions.where(within("event_timestamp", as_of, widest) & F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.max("event_timestamp").alias("_last"))
             .select(utc_date("_last").alias("d")))
    buys = (purchase_events(purchases.where(within("event_timestamp", as_of, widest)))
            .select(utc_date("event_timestamp").alias("d"), "usd_cost"))
    tagged = (users.select("d", F.lit(1).alias("u"), F.lit(None).cast("decimal(18,2)").alias("usd_cost"))
              .unionByName(buys.select("d", F.lit(0).alias("u"), "usd_cost")))
    aggs = []
    for n in windows:
        inside = _in("d", as_of, n)
        aggs += [count_if(inside & (F.col("u") == 1)).alias(f"a{n}"),
                 F.sum(F.when(inside, F.col("usd_cost"))).cast(MONEY_SUM).alias(f"r{n}")]
    pairs = ", ".join(f"{n}L, a{n}, r{n}" for n in windows)
    return (tagged.agg(*aggs)
            .select(F.expr(f"stack({len(windows)}, {pairs}) AS (window_days, active_users, revenue)"))
            .withColumn("arpu", ratio("revenue", "active_users")))


def session_event_summary(sessions: DataFrame, battles: DataFrame, purchases: DataFrame,
                          ships: DataFrame) -> DataFrame:
    """One row per (session_id, user_id) with distinct event counts and once-counted revenue.

    Each log is reduced to one row per (key, event) and then per key before
    the single join to the sessions: aggregate first, join second.
    """
    ev = (_keyed_events(battles, "b", F.lit(None))
          .unionByName(_keyed_events(purchases, "p", F.col("usd_cost")))
          .unionByName(_keyed_events(ships, "t", F.lit(None)))
          .where(F.col("join_key").isNotNull())
          .groupBy("join_key", "kind", "event_uuid").agg(F.max("cost").alias("cost")))
    per_key = ev.groupBy("join_key").agg(
        count_if(F.col("kind") == "b").alias("battle_count"),
        count_if(F.col("kind") == "p").alias("purchase_count"),
        count_if(F.col("kind") == "t").alias("ship_transaction_count"),
        F.sum("cost").cast(MONEY_SUM).alias("revenue"))
    sess = (sessions.select("session_id", "user_id", "event_timestamp",
                            join_key("session_id", "user_id").alias("join_key"))
            .where(F.col("join_key").isNotNull())
            .groupBy("session_id", "user_id", "join_key")
            .agg(F.min("event_timestamp").alias("session_start")))
    return (sess.join(per_key, "join_key", "left")
            .select("session_id", "user_id", "join_key", "session_start",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("battle_count", "purchase_count", "ship_transaction_count")],
                    "revenue"))


def fanout_reconciliation(sessions: DataFrame, battles: DataFrame, purchases: DataFrame,
                          ships: DataFrame) -> DataFrame:
    """Per session date: revenue summed over the fact against each matched purchase once."""
    from fleetlake.operators.fact import event_key_stats, session_grain

    grain = session_grain(sessions, event_key_stats(battles, purchases, ships))
    fact = grain.groupBy("session_date").agg(F.sum("fact_revenue").cast(MONEY_SUM).alias("fact_revenue"))
    keys = grain.where(F.col("join_key").isNotNull()).select("session_date", "join_key").distinct()
    bought = (purchases.select(join_key("session_id", "user_id").alias("join_key"), "event_uuid", "usd_cost")
              .where(F.col("join_key").isNotNull()))
    true = (keys.join(bought, "join_key")
            .groupBy("session_date", "event_uuid").agg(F.max("usd_cost").alias("usd_cost"))
            .groupBy("session_date").agg(F.sum("usd_cost").cast(MONEY_SUM).alias("true_revenue")))
    return fact.join(true, "session_date", "left").select("session_date", "fact_revenue", "true_revenue")


def session_users(sessions: DataFrame) -> DataFrame:
    """One row per session row: its user, geo location, spender flag and join key."""
    return sessions.select("user_id", "user_geo_location", "user_is_spender",
                           join_key("session_id", "user_id").alias("join_key"))


def returning_user_rows(sessions: DataFrame, registrations: DataFrame) -> DataFrame:
    """Session rows of users absent from registrations (NULL user ids kept), with their key."""
    return session_users(sessions).join(registered_ids(registrations), "user_id", "left_anti")


def returning_user_table(sessions: DataFrame, registrations: DataFrame) -> DataFrame:
    """One row per returning user id (all NULL ids form one row): the star schema's user table.

    The spender flag and key come from the same session row: the one first in
    (key, spender flag) order, so the pick is deterministic.
    """
    rows = returning_user_rows(sessions, registrations)
    pick = F.min(F.struct("join_key", "user_is_spender"))
    return (rows.groupBy("user_id").agg(pick.alias("_row"))
            .select("user_id", F.col("_row.user_is_spender").alias("user_is_spender"),
                    F.col("_row.join_key").alias("user_join_key")))


def key_collisions(sessions: DataFrame) -> DataFrame:
    """Join keys produced by two or more different (session_id, user_id) pairs."""
    return (sessions.select("session_id", "user_id", join_key("session_id", "user_id").alias("join_key"))
            .where(F.col("join_key").isNotNull())
            .groupBy("join_key").agg(F.count_distinct("session_id", "user_id").alias("pair_count"))
            .where(F.col("pair_count") >= 2))


# Queries over a source directory.

def registered_users(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return registered_user_counts(GameLogs(spark, source_dir).registrations, as_of)


def returning_spenders(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return returning_spender_counts(logs.sessions, logs.registrations)


def cohort_retention(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return cohort_activity(logs.registrations, logs.battles, as_of, (1, 3, 7),
                           "battled_user_count", "retention_rate")


def cohort_conversion(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return (cohort_activity(logs.registrations, logs.purchases, as_of, (7,),
                            "buyer_count", "conversion_rate").drop("window_days"))


def pre_purchase_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return pre_purchase_counts(logs.registrations, logs.purchases, logs.battles, logs.logins)


def revenue_sum_per_user(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return revenue_per_user_window(GameLogs(spark, source_dir).purchases, as_of)


def new_user_daily_battles(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return daily_battles_after_registration(logs.registrations, logs.battles)


def daily_battle_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    return battles_per_user_day(GameLogs(spark, source_dir).battles)


def ship_popularity_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return ship_popularity(GameLogs(spark, source_dir).ships)


def true_arpu(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return once_counted_arpu(logs.sessions, logs.purchases, as_of)


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return session_event_summary(logs.sessions, logs.battles, logs.purchases, logs.ships)


def fanout_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return fanout_reconciliation(logs.sessions, logs.battles, logs.purchases, logs.ships)


def returning_users(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return returning_user_rows(logs.sessions, logs.registrations)


def returning_users_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return returning_user_table(logs.sessions, logs.registrations)


def join_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_collisions(GameLogs(spark, source_dir).sessions)
