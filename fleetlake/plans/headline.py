"""Headline KPIs: one-row answers for an ``as_of`` date.

Each window ``W(n)`` keeps sessions whose UTC date is on or after
``as_of - n``, with no upper bound, so "daily", "weekly" and "monthly" span 2,
8 and 31 calendar dates and future-dated sessions count. Every query returns
exactly one row, also when nothing qualifies.

The fact-based figures (revenue, ARPU, ARRPU) are the star schema's sums over
its fanned-out rows: a purchase in a session with three battles counts three
times. They are computed from :func:`fleetlake.operators.fact.session_grain`
instead of the materialised fact, so no fan-out is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import MONEY_SUM, is_true, join_key, ratio, since, since_on_grain
from fleetlake.plans.common import registered_ids
from fleetlake.sources.logs import GameLogs

# Window lengths (days before as_of) of the period suffixes.
PERIODS = {"daily": 1, "weekly": 7, "monthly": 30}
RETENTION_PERIODS = {"one_day": 1, "three_day": 3, "seven_day": 7}


def grain_of(logs: GameLogs) -> DataFrame:
    """Session rows with their fact fan-out, from the logs of ``logs``."""
    return logs.grain()


def active_user_count(sessions: DataFrame, as_of, days: int) -> DataFrame:
    """Distinct users with a session in ``W(days)``."""
    return sessions.where(since("event_timestamp", as_of, days)).agg(
        F.count_distinct("user_id").alias("active_user_count"))


def new_user_count(sessions: DataFrame, registrations: DataFrame, as_of, days: int) -> DataFrame:
    """Distinct users active in ``W(days)`` who appear in registrations at any time."""
    active = sessions.where(since("event_timestamp", as_of, days)).select("user_id").distinct()
    return active.join(registered_ids(registrations), "user_id", "left_semi").agg(
        F.count("user_id").alias("new_user_count"))


def spender_count(sessions: DataFrame, as_of, days: int, column: str) -> DataFrame:
    """Distinct users flagged as spenders on a session in ``W(days)``."""
    return sessions.where(since("event_timestamp", as_of, days) & is_true("user_is_spender")).agg(
        F.count_distinct("user_id").alias(column))


def fact_revenue(grain: DataFrame, as_of, days: int, column: str) -> DataFrame:
    """Purchase cost summed over fact rows of sessions in ``W(days)``, fan-out included."""
    return grain.where(since_on_grain(as_of, days)).agg(
        F.sum("fact_revenue").cast(MONEY_SUM).alias(column))


def revenue_per_user(grain: DataFrame, as_of, days: int, period: str) -> DataFrame:
    """ARPU: active users, fact revenue and their ratio over ``W(days)``."""
    g = grain.where(since_on_grain(as_of, days))
    users, revenue = f"active_users_{period}", f"revenue_{period}"
    return g.agg(
        F.count_distinct("user_id").alias(users),
        F.sum("fact_revenue").cast(MONEY_SUM).alias(revenue),
    ).select(users, revenue, ratio(revenue, users).alias(f"arpu_{period}"))


def revenue_per_spender(grain: DataFrame, as_of, days: int, period: str) -> DataFrame:
    """ARRPU: spenders, their fact revenue and its ratio over ``W(days)``.

    The spender filter applies to the revenue too: only the flagged sessions'
    purchases count.
    """
    g = grain.where(since_on_grain(as_of, days) & is_true("user_is_spender"))
    users, revenue = f"spenders_{period}", f"revenue_{period}"
    return g.agg(
        F.count_distinct("user_id").alias(users),
        F.sum("fact_revenue").cast(MONEY_SUM).alias(revenue),
    ).select(users, revenue, ratio(revenue, users).alias(f"arrpu_{period}"))


def _engaged_over_new(sessions: DataFrame, registrations: DataFrame, events: DataFrame,
                      as_of, days: int, numerator: str, rate: str) -> DataFrame:
    """Distinct event users over active registered users, among sessions in ``W(days)``.

    The event users are all users of events whose key matches a session in the
    window, registered or not, so the rate can exceed 1. Both counts come out
    of one aggregate over a tagged union, which needs no join of the two.
    """
    window = sessions.where(since("event_timestamp", as_of, days))
    active_new = (window.select("user_id").distinct()
                  .join(registered_ids(registrations), "user_id", "left_semi"))
    keys = window.select(join_key("session_id", "user_id").alias("join_key")) \
        .where(F.col("join_key").isNotNull())  # no distinct(): it would keep a hot key's join from being split
    engaged = (events.select(join_key("session_id", "user_id").alias("join_key"), "user_id")
               .where(F.col("user_id").isNotNull())
               .join(keys, "join_key", "left_semi").select("user_id").distinct())
    tagged = (active_new.select(F.lit(True).alias("is_new"), "user_id")
              .unionByName(engaged.select(F.lit(False).alias("is_new"), "user_id")))
    return tagged.agg(
        F.count(F.when(F.col("is_new"), True)).alias("new_user_count"),
        F.count(F.when(~F.col("is_new"), True)).alias(numerator),
    ).select("new_user_count", numerator, ratio(numerator, "new_user_count").alias(rate))


def retention_rate(sessions: DataFrame, registrations: DataFrame, battles: DataFrame,
                   as_of, days: int, prefix: str) -> DataFrame:
    """All battling users over active registered users in ``W(days)``; can exceed 1."""
    return _engaged_over_new(sessions, registrations, battles, as_of, days,
                             "multiplayer_user_count", f"{prefix}_retention_rate")


def conversion_rate(sessions: DataFrame, registrations: DataFrame, purchases: DataFrame,
                    as_of, days: int = 7) -> DataFrame:
    """All buying users over active registered users in ``W(days)``; can exceed 1."""
    return _engaged_over_new(sessions, registrations, purchases, as_of, days,
                             "item_purchased_user_count", "seven_day_conversion_rate")


# Queries over a source directory, one per published KPI.

def active_users_daily(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return active_user_count(GameLogs(spark, source_dir).sessions, as_of, PERIODS["daily"])


def active_users_weekly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return active_user_count(GameLogs(spark, source_dir).sessions, as_of, PERIODS["weekly"])


def active_users_monthly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return active_user_count(GameLogs(spark, source_dir).sessions, as_of, PERIODS["monthly"])


def _new(spark, source_dir, as_of, days):
    logs = GameLogs(spark, source_dir)
    return new_user_count(logs.sessions, logs.registrations, as_of, days)


def new_users_daily(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return _new(spark, source_dir, as_of, PERIODS["daily"])


def new_users_weekly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return _new(spark, source_dir, as_of, PERIODS["weekly"])


def new_users_monthly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return _new(spark, source_dir, as_of, PERIODS["monthly"])


def revenue_daily(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return fact_revenue(grain_of(GameLogs(spark, source_dir)), as_of, 1, "revenue_daily")


def revenue_weekly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return fact_revenue(grain_of(GameLogs(spark, source_dir)), as_of, 7, "revenue_weekly")


def revenue_monthly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return fact_revenue(grain_of(GameLogs(spark, source_dir)), as_of, 30, "revenue_monthly")


def spenders_daily(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return spender_count(GameLogs(spark, source_dir).sessions, as_of, 1, "spenders_daily")


def spenders_weekly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return spender_count(GameLogs(spark, source_dir).sessions, as_of, 7, "spenders_weekly")


def spenders_monthly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Monthly spenders; the published column keeps its historical name ``spenders_weekly``."""
    return spender_count(GameLogs(spark, source_dir).sessions, as_of, 30, "spenders_weekly")


def arpu_daily(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return revenue_per_user(grain_of(GameLogs(spark, source_dir)), as_of, 1, "daily")


def arpu_weekly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return revenue_per_user(grain_of(GameLogs(spark, source_dir)), as_of, 7, "weekly")


def arpu_monthly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return revenue_per_user(grain_of(GameLogs(spark, source_dir)), as_of, 30, "monthly")


def arrpu_daily(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return revenue_per_spender(grain_of(GameLogs(spark, source_dir)), as_of, 1, "daily")


def arrpu_weekly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return revenue_per_spender(grain_of(GameLogs(spark, source_dir)), as_of, 7, "weekly")


def arrpu_monthly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return revenue_per_spender(grain_of(GameLogs(spark, source_dir)), as_of, 30, "monthly")


def _retention(spark, source_dir, as_of, prefix):
    logs = GameLogs(spark, source_dir)
    return retention_rate(logs.sessions, logs.registrations, logs.battles, as_of,
                          RETENTION_PERIODS[prefix], prefix)


def one_day_retention_rate(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return _retention(spark, source_dir, as_of, "one_day")


def three_day_retention_rate(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return _retention(spark, source_dir, as_of, "three_day")


def seven_day_retention_rate(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return _retention(spark, source_dir, as_of, "seven_day")


def seven_day_conversion_rate(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return conversion_rate(logs.sessions, logs.registrations, logs.purchases, as_of, 7)
