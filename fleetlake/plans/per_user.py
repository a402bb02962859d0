"""Per-user and per-ship KPIs over the star schema's fact.

Each figure is defined over the fanned-out fact rows (session x battle x
purchase x ship transaction) and keeps that meaning: counts are fact rows, and
a purchase is repeated once per battle and ship row of its session. They are
computed from per-key aggregates multiplied by the session's fan-out factors
(:mod:`fleetlake.operators.fact`), never from the materialised fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import MONEY_SUM, join_key, ratio, since_on_grain, utc_date
from fleetlake.plans.headline import grain_of
from fleetlake.sources.logs import GameLogs


def _ship_rows(ships: DataFrame, purchases_only: bool) -> DataFrame:
    s = ships.where(F.col("ship_name").isNotNull())
    if purchases_only:
        s = s.where(F.col("sc_amount") < 0)
    return (s.select(join_key("session_id", "user_id").alias("join_key"), "ship_name")
            .where(F.col("join_key").isNotNull())
            .groupBy("join_key", "ship_name").agg(F.count(F.lit(1)).alias("ship_rows")))


def ship_quantities(grain: DataFrame, ships: DataFrame, purchases_only: bool = False) -> DataFrame:
    """Fact rows per (session user, ship name, session date) with a non-NULL ship name.

    A ship row of a session appears once per battle and purchase row of that
    session, so its weight is ``b_mult * p_mult``. Names compare as stored.
    """
    sess = (grain.where(F.col("join_key").isNotNull())
            .groupBy("join_key", "user_id", "session_date")
            .agg(F.sum(F.col("b_mult") * F.col("p_mult")).alias("w")))
    return (
        sess.join(_ship_rows(ships, purchases_only), "join_key")
        .groupBy("user_id", "ship_name", "session_date")
        .agg(F.sum(F.col("w") * F.col("ship_rows")).alias("ship_quantity"))
        .select(F.col("user_id").alias("session_user_id"),
                F.col("ship_name").alias("ship_trans_ship_name"),
                F.col("session_date").alias("session_event_timestamp"),
                F.col("ship_quantity").cast("bigint"))
    )


def battle_rows_by_day(grain: DataFrame, battles: DataFrame) -> DataFrame:
    """Fact rows carrying a battle, per (session user, battle date).

    Each battle row of a session appears once per purchase and ship row, so its
    weight is ``p_mult * t_mult`` for every session row with that key.
    """
    sess = (grain.where(F.col("join_key").isNotNull() & F.col("user_id").isNotNull())
            .groupBy("join_key", "user_id")
            .agg(F.sum(F.col("p_mult") * F.col("t_mult")).alias("w")))
    days = (battles.select(join_key("session_id", "user_id").alias("join_key"),
                           utc_date("event_timestamp").alias("battle_date"))
            .where(F.col("join_key").isNotNull())
            .groupBy("join_key", "battle_date").agg(F.count(F.lit(1)).alias("n")))
    return (sess.join(days, "join_key")
            .groupBy("user_id", "battle_date")
            .agg(F.sum(F.col("w") * F.col("n")).alias("fact_rows")))


def purchase_anchor(grain: DataFrame, require_battle_user: bool) -> DataFrame:
    """Per session user: ``reg_day`` and ``first_purchase_day`` over fact rows with a purchase.

    ``reg_day`` is the earliest session date among the user's sessions that
    have a purchase (and, when ``require_battle_user``, a battle with a user
    id); ``first_purchase_day`` the earliest purchase date among them.
    """
    cond = (F.col("n_purchases") > 0) & F.col("user_id").isNotNull()
    if require_battle_user:
        cond = cond & (F.col("n_battles_with_user") > 0)
    return (grain.where(cond).groupBy("user_id")
            .agg(F.min("session_date").alias("reg_day"),
                 F.min("first_purchase_date").alias("first_purchase_day")))


def battle_amount_between(grain: DataFrame, battles: DataFrame) -> DataFrame:
    anchor = purchase_anchor(grain, require_battle_user=True)
    rows = battle_rows_by_day(grain, battles).join(anchor, "user_id")
    return (rows.where(F.col("battle_date").between(F.col("reg_day"), F.col("first_purchase_day")))
            .groupBy("user_id").agg(F.sum("fact_rows").cast("bigint").alias("battle_amount"))
            .where(F.col("battle_amount") > 0)
            .withColumnRenamed("user_id", "session_user_id"))


def login_amount_between(grain: DataFrame) -> DataFrame:
    anchor = purchase_anchor(grain, require_battle_user=False)
    rows = grain.where(F.col("user_id").isNotNull()).join(anchor, "user_id")
    return (rows.where(F.col("session_date").between(F.col("reg_day"), F.col("first_purchase_day")))
            .groupBy("user_id").agg(F.sum("fact_rows").cast("bigint").alias("login_amount"))
            .where(F.col("login_amount") > 0)
            .withColumnRenamed("user_id", "session_user_id"))


def days_to_purchase(grain: DataFrame) -> DataFrame:
    anchor = purchase_anchor(grain, require_battle_user=False)
    return anchor.select(
        F.col("user_id").alias("session_user_id"),
        F.datediff("first_purchase_day", "reg_day").cast("bigint").alias("period_length_day"))


def revenue_per_active_day(grain: DataFrame, column: str, as_of=None,
                           days: int | None = None) -> DataFrame:
    """Fact revenue over distinct session dates, per user with a purchase.

    With ``days`` the fact is first limited to ``W(days)``, so the purchase's
    session must be in the window too.
    """
    g = grain.where(F.col("user_id").isNotNull())
    if days is not None:
        g = g.where(since_on_grain(as_of, days))
    per_user = (g.groupBy("user_id")
                .agg(F.sum("fact_revenue").cast(MONEY_SUM).alias("rev"),
                     F.count_distinct("session_date").alias("active_days"),
                     F.max("n_purchases").alias("purchases")))
    return per_user.where(F.col("purchases") > 0).select(
        F.col("user_id").alias("session_user_id"), ratio("rev", "active_days").alias(column))


def new_user_battle_count(grain: DataFrame, battles: DataFrame, registrations: DataFrame,
                          horizon_days: int) -> DataFrame:
    """Fact battle rows dated before the first session date plus ``horizon_days``.

    Every fact row of the user is paired with each of the user's registration
    rows (a second registration doubles the count); there is no lower bound.
    """
    first = (grain.where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.min("session_date").alias("reg_day")))
    regs = (registrations.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("registrations")))
    rows = battle_rows_by_day(grain, battles).join(first, "user_id")
    counted = (rows.where(F.col("battle_date") < F.date_add("reg_day", horizon_days))
               .groupBy("user_id").agg(F.sum("fact_rows").alias("fact_rows")))
    return (counted.join(regs, "user_id")
            .select(F.col("user_id").alias("session_user_id"),
                    (F.col("fact_rows") * F.col("registrations")).cast("bigint")
                    .alias("battle_participation_count"))
            .where(F.col("battle_participation_count") > 0))


def battle_participation(sessions: DataFrame, battles: DataFrame) -> DataFrame:
    """Distinct battle event ids over each session user's fact rows; 0 without battles.

    Battles meet sessions in an inner join (whose skewed keys adaptive
    execution can split); users without battles are added back from the
    per-user counts, which hold one row per user.
    """
    users = (sessions.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
             .select("user_id", join_key("session_id", "user_id").alias("join_key")).distinct())
    events = (battles.select(join_key("session_id", "user_id").alias("join_key"), "event_id")
              .where(F.col("join_key").isNotNull() & F.col("event_id").isNotNull()).distinct())
    counts = (events.join(users.where(F.col("join_key").isNotNull()), "join_key")
              .groupBy("user_id").agg(F.count_distinct("event_id").alias("n")))
    return (users.select("user_id").distinct().join(counts, "user_id", "left")
            .select(F.col("user_id").alias("session_user_id"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("active_user_battle_participation")))


# Queries over a source directory.

def user_ship_table(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return ship_quantities(grain_of(logs), logs.ships)


def daily_ship_table(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return ship_quantities(grain_of(logs), logs.ships, purchases_only=True)


def battle_amount_reg_to_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return battle_amount_between(grain_of(logs), logs.battles)


def login_amount_reg_to_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return login_amount_between(grain_of(GameLogs(spark, source_dir)))


def day_amount_reg_to_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return days_to_purchase(grain_of(GameLogs(spark, source_dir)))


def average_rev_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_per_active_day(grain_of(GameLogs(spark, source_dir)), "average_rev_per_user")


def daily_rev_per_user(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return revenue_per_active_day(grain_of(GameLogs(spark, source_dir)), "daily_rev_per_user", as_of, 1)


def weekly_rev_per_user(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return revenue_per_active_day(grain_of(GameLogs(spark, source_dir)), "weekly_rev_per_user", as_of, 7)


def monthly_rev_per_user(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return revenue_per_active_day(grain_of(GameLogs(spark, source_dir)), "monthly_rev_per_user", as_of, 30)


def _new_user_battles(spark, source_dir, horizon_days):
    logs = GameLogs(spark, source_dir)
    return new_user_battle_count(grain_of(logs), logs.battles, logs.registrations, horizon_days)


def new_user_battle_count_1_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return _new_user_battles(spark, source_dir, 1)


def new_user_battle_count_3_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return _new_user_battles(spark, source_dir, 3)


def new_user_battle_count_7_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return _new_user_battles(spark, source_dir, 7)


def new_user_battle_count_14_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return _new_user_battles(spark, source_dir, 14)


def battle_participation_active(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return battle_participation(logs.sessions, logs.battles)
