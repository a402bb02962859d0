"""Daily analytics over the logs: activity series, revenue breakdowns, ship flows, audits.

Every figure counts an event once per ``event_uuid`` unless stated otherwise,
and every date is a UTC calendar date. Date spines (one row per calendar date)
are generated from the data's own range with ``sequence`` + ``explode``; they
hold one row per day, whatever the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import (
    MONEY_SUM, as_date, count_if, folded_lower, folded_upper, is_true, ratio, utc_date,
)
from fleetlake.operators.intervals import change_intervals
from fleetlake.plans.cohorts import purchase_events
from fleetlake.plans.common import first_registration, registered_ids
from fleetlake.sources.logs import GameLogs


def date_spine(dates: DataFrame, column: str = "d") -> DataFrame:
    """Every date from the earliest to the latest value of ``dates[column]``."""
    return (dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
            .where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias(column)))


def kpi_series(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per date of the whole span: active users, once-counted revenue and their ratio."""
    active = (sessions.where(F.col("user_id").isNotNull())
              .groupBy(utc_date("event_timestamp").alias("d"))
              .agg(F.count_distinct("user_id").alias("active_users")))
    revenue = (purchase_events(purchases)
               .groupBy(utc_date("event_timestamp").alias("d"))
               .agg(F.sum("usd_cost").alias("revenue")))
    all_dates = (sessions.select(utc_date("event_timestamp").alias("d"))
                 .unionByName(purchases.select(utc_date("event_timestamp").alias("d"))))
    return (date_spine(all_dates)
            .join(active, "d", "left").join(revenue, "d", "left")
            .select(F.col("d").alias("activity_date"),
                    F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
                    F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"))
            .withColumn("arpu", ratio("revenue", "active_users")))


def rolling_actives(sessions: DataFrame, spans=(1, 7, 30)) -> DataFrame:
    """Distinct users over trailing windows of each span, for every date, without fan-out.

    A user active on day ``a`` is counted on dates ``[a, a + span)``. Cut at the
    user's next active day, these intervals are disjoint, so each active day
    contributes one +1 at its start and one -1 at its end to a per-date
    histogram; a running sum over the date spine gives the distinct count. The
    data is never multiplied by the span length.
    """
    days = (sessions.where(F.col("user_id").isNotNull())
            .select("user_id", utc_date("event_timestamp").alias("d")).distinct())
    nxt = F.lead("d").over(Window.partitionBy("user_id").orderBy("d"))
    days = days.withColumn("next_d", nxt)
    deltas = []
    for n in spans:
        end = F.date_add("d", n)
        end = F.when(F.col("next_d").isNotNull() & (F.col("next_d") < end), F.col("next_d")).otherwise(end)
        deltas.append(F.struct(F.lit(n).alias("span"), F.col("d").alias("at"), F.lit(1).alias("delta")))
        deltas.append(F.struct(F.lit(n).alias("span"), end.alias("at"), F.lit(-1).alias("delta")))
    events = days.select(F.inline(F.array(*deltas)))
    hist = events.groupBy("at").pivot("span", list(spans)).agg(F.sum("delta"))
    spine = date_spine(sessions.select(utc_date("event_timestamp").alias("d")))
    run = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = spine.join(hist.withColumnRenamed("at", "d"), "d", "left")
    cols = [F.sum(F.coalesce(F.col(str(n)), F.lit(0))).over(run).cast("bigint").alias(f"c{n}")
            for n in spans]
    return out.select("d", *cols)


def rolling_active_user_table(sessions: DataFrame) -> DataFrame:
    r = rolling_actives(sessions, (1, 7, 30))
    return r.select(F.col("d").alias("activity_date"), F.col("c1").alias("dau"),
                    F.col("c7").alias("wau"), F.col("c30").alias("mau"),
                    ratio("c1", "c30").alias("stickiness"))


def retention_matrix(registrations: DataFrame, sessions: DataFrame, as_of, max_offset: int = 29) -> DataFrame:
    """Cohorts by registration date x days since registration: share with a session that day."""
    end = as_date(as_of)
    regs = first_registration(registrations)
    sizes = regs.groupBy(F.col("reg_date").alias("cohort_date")).agg(F.count(F.lit(1)).alias("cohort_size"))
    seen = (sessions.where(F.col("user_id").isNotNull())
            .select("user_id", utc_date("event_timestamp").alias("d")).distinct()
            .join(regs, "user_id")
            .withColumn("day_offset", F.datediff("d", "reg_date"))
            .where(F.col("day_offset").between(0, max_offset) & (F.col("d") <= F.lit(end)))
            .groupBy(F.col("reg_date").alias("cohort_date"), "day_offset")
            .agg(F.count(F.lit(1)).alias("retained_users")))
    last = F.least(F.lit(max_offset), F.datediff(F.lit(end), F.col("cohort_date")))
    grid = (sizes.where(F.col("cohort_date") <= F.lit(end))
            .select("cohort_date", "cohort_size", F.explode(F.sequence(F.lit(0), last)).alias("day_offset")))
    return (grid.join(seen, ["cohort_date", "day_offset"], "left")
            .select("cohort_date", F.col("day_offset").cast("bigint"),
                    F.col("cohort_size").cast("bigint"),
                    F.coalesce("retained_users", F.lit(0)).cast("bigint").alias("retained_users"))
            .withColumn("retention_rate", ratio("retained_users", "cohort_size")))


def lifetime_revenue(purchases: DataFrame) -> DataFrame:
    """Per user and purchase date: that day's revenue and the running total to date."""
    daily = (purchase_events(purchases).where(F.col("user_id").isNotNull())
             .groupBy("user_id", utc_date("event_timestamp").alias("purchase_date"))
             .agg(F.coalesce(F.sum("usd_cost"), F.lit(0)).cast(MONEY_SUM).alias("day_revenue")))
    run = (Window.partitionBy("user_id").orderBy("purchase_date")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_revenue", F.sum("day_revenue").over(run).cast(MONEY_SUM))


def top_revenue_users(purchases: DataFrame, k: int = 100) -> DataFrame:
    """Users whose all-time revenue rank is at most ``k`` (ties at the boundary included).

    The k-th highest revenue is found with a bounded top-k (each partition keeps
    k rows), then every user at or above it is ranked. Only that short list is
    ranked in one window.
    """
    per_user = (purchase_events(purchases).where(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.sum("usd_cost").cast(MONEY_SUM).alias("revenue"))
                .where(F.col("revenue").isNotNull()))
    threshold = per_user.orderBy(F.desc("revenue")).limit(k).agg(F.min("revenue")).scalar()
    top = per_user.where(F.col("revenue") >= threshold)
    return top.withColumn("revenue_rank",
                          F.rank().over(Window.orderBy(F.desc("revenue"))).cast("bigint"))


def revenue_by_market(purchases: DataFrame) -> DataFrame:
    ev = (purchases.select("event_uuid", "user_id", "usd_cost",
                           folded_upper("payment_country").alias("country"),
                           folded_lower("platform").alias("platform")))
    ev = ev.groupBy("event_uuid").agg(F.first("country").alias("country"), F.first("platform").alias("platform"),
                                      F.first("user_id", ignorenulls=True).alias("user_id"),
                                      F.max("usd_cost").alias("usd_cost"))
    return (ev.groupBy("country", "platform")
            .agg(F.count(F.lit(1)).alias("purchase_count"),
                 F.count_distinct("user_id").alias("buyer_count"),
                 F.sum("usd_cost").cast(MONEY_SUM).alias("revenue")))


def map_popularity(battles: DataFrame) -> DataFrame:
    per_map = (battles.where(F.col("map_name").isNotNull())
               .groupBy(utc_date("event_timestamp").alias("event_date"), "map_name")
               .agg(F.count_distinct("multiplayer_battle_id").alias("match_count"),
                    F.count_distinct("user_id").alias("player_count")))
    day = Window.partitionBy("event_date").orderBy(F.desc("match_count"))
    return per_map.withColumn("map_rank", F.rank().over(day).cast("bigint"))


def battle_modes(battles: DataFrame) -> DataFrame:
    return (battles.groupBy(utc_date("event_timestamp").alias("event_date"), "multiplayer_battle_mode")
            .agg(F.count_distinct("event_uuid").alias("battle_count"),
                 F.count_distinct("user_id").alias("player_count")))


def login_failures(logins: DataFrame) -> DataFrame:
    return (logins.groupBy(utc_date("event_timestamp").alias("event_date"),
                           folded_lower("platform").alias("platform"))
            .agg(F.count_distinct("event_uuid").alias("attempts"),
                 F.count_distinct(F.when(F.col("login_successful") == F.lit(False), F.col("event_uuid")))
                 .alias("failures"))
            .withColumn("failure_rate", ratio("failures", "attempts")))


def _ship_events(ships: DataFrame) -> DataFrame:
    return (ships.groupBy("event_uuid")
            .agg(F.first("user_id", ignorenulls=True).alias("user_id"),
                 F.first("ship_name", ignorenulls=True).alias("ship_name"),
                 F.min("event_timestamp").alias("event_timestamp"),
                 F.first("sc_amount", ignorenulls=True).alias("sc_amount")))


def ship_flows(ships: DataFrame) -> DataFrame:
    ev = _ship_events(ships).where(F.col("ship_name").isNotNull())
    return (ev.groupBy(utc_date("event_timestamp").alias("event_date"), "ship_name")
            .agg(count_if(F.col("sc_amount") < 0).alias("bought"),
                 count_if(F.col("sc_amount") > 0).alias("sold"),
                 count_if(F.col("sc_amount") == 0).alias("granted"),
                 F.coalesce(F.sum("sc_amount"), F.lit(0)).cast("bigint").alias("net_sc_amount")))


def ship_holdings(ships: DataFrame) -> DataFrame:
    ev = _ship_events(ships).where(F.col("ship_name").isNotNull() & F.col("user_id").isNotNull())
    return (ev.groupBy("user_id", "ship_name")
            .agg(count_if(F.col("sc_amount") <= 0).alias("acquired"),
                 count_if(F.col("sc_amount") > 0).alias("sold"))
            .withColumn("net_held", F.col("acquired") - F.col("sold")))


def spender_flag_mismatches(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    flagged = (sessions.where(F.col("user_id").isNotNull() & is_true("user_is_spender"))
               .select("user_id").distinct().withColumn("flagged", F.lit(True)))
    paid = (purchases.where(F.col("user_id").isNotNull() & (F.col("usd_cost") > 0)
                            & ~is_true("is_sandbox"))
            .groupBy("user_id").agg(F.count_distinct("event_uuid").alias("paid_purchase_count")))
    both = flagged.join(paid, "user_id", "full")
    return (both.where(F.col("flagged").isNull() | F.col("paid_purchase_count").isNull())
            .select("user_id",
                    F.when(F.col("flagged").isNotNull(), F.lit("flag_without_purchase"))
                    .otherwise(F.lit("purchase_without_flag")).alias("issue"),
                    F.coalesce("paid_purchase_count", F.lit(0)).cast("bigint").alias("paid_purchase_count")))


def new_vs_returning(sessions: DataFrame, registrations: DataFrame) -> DataFrame:
    days = sessions.select("user_id", utc_date("event_timestamp").alias("activity_date")).distinct()
    regs = registered_ids(registrations).withColumn("registered", F.lit(True))
    return (days.join(regs, "user_id", "left")
            .groupBy("activity_date")
            .agg(count_if(F.col("registered").isNotNull()).alias("new_active"),
                 count_if(F.col("user_id").isNotNull() & F.col("registered").isNull()).alias("returning_active")))


def churned(sessions: DataFrame, as_of) -> DataFrame:
    """Users with a session in ``[as_of-29, as_of-7]`` and none in ``[as_of-6, as_of]``."""
    end = as_date(as_of)
    lo = dt.datetime(*(end - dt.timedelta(days=29)).timetuple()[:3], tzinfo=dt.timezone.utc)
    cut = dt.datetime(*(end - dt.timedelta(days=6)).timetuple()[:3], tzinfo=dt.timezone.utc)
    hi = dt.datetime(*(end + dt.timedelta(days=1)).timetuple()[:3], tzinfo=dt.timezone.utc)
    ts = F.col("event_timestamp")
    recent = (sessions.where(F.col("user_id").isNotNull() & (ts >= F.lit(lo)) & (ts < F.lit(hi)))
              .groupBy("user_id")
              .agg(F.max(F.when(ts < F.lit(cut), ts)).alias("last_session"),
                   count_if(ts >= F.lit(cut)).alias("recent")))
    return recent.where(F.col("last_session").isNotNull() & (F.col("recent") == 0)) \
        .select("user_id", "last_session")


def net_revenue(purchases: DataFrame) -> DataFrame:
    ev = (purchases.groupBy("event_uuid")
          .agg(F.min("event_timestamp").alias("event_timestamp"), F.max("usd_cost").alias("usd_cost"),
               F.max(is_true("is_sandbox")).alias("sandbox"),
               F.min(is_true("validated")).alias("validated"),
               F.max(folded_lower("is_freetrial").isin("true", "1")).alias("trial")))
    keep = (~F.col("sandbox")) & F.col("validated") & (F.col("usd_cost") > 0) & ~F.coalesce("trial", F.lit(False))
    return (ev.groupBy(utc_date("event_timestamp").alias("purchase_date"))
            .agg(F.coalesce(F.sum("usd_cost"), F.lit(0)).cast(MONEY_SUM).alias("gross_revenue"),
                 F.coalesce(F.sum(F.when(keep, F.col("usd_cost"))), F.lit(0)).cast(MONEY_SUM)
                 .alias("net_revenue")))


def ship_tier_mix(battles: DataFrame) -> DataFrame:
    """Battle events per day, ship tier and battle mode; a missing tier or mode is a group of its own."""
    return (battles.groupBy(utc_date("event_timestamp").alias("event_date"), "ship_tier", "multiplayer_battle_mode")
            .agg(F.count_distinct("event_uuid").alias("battle_count")))


def payer_conversion(registrations: DataFrame, purchases: DataFrame, days: int = 7) -> DataFrame:
    """Registered users per registration week and platform, and the share that paid in their first ``days`` days.

    A user counts once, under the platform and date of their earliest registration. Refunds, free
    and sandbox purchases are no payments.
    """
    earliest = F.min(F.struct("event_timestamp", "event_uuid", "collect_inserted_timestamp",
                              folded_lower("platform").alias("platform"))).alias("r")
    users = (registrations.where("user_id is not null and event_timestamp is not null")
             .groupBy("user_id").agg(earliest)
             .select("user_id", utc_date("r.event_timestamp").alias("registered"), "r.platform"))
    paid = (purchases.where("usd_cost > 0 and not coalesce(is_sandbox, false)")
            .select(F.col("user_id").alias("payer"), utc_date("event_timestamp").alias("paid")))
    in_time = F.col("paid").between(F.col("registered"), F.date_add("registered", days - 1))
    payers = users.join(paid, (F.col("user_id") == F.col("payer")) & in_time, "left_semi")
    return (users.join(payers.select("user_id", F.lit(True).alias("pays")), "user_id", "left")
            .groupBy(F.trunc("registered", "week").alias("registration_week"), "platform")
            .agg(F.count("*").alias("registered_users"), F.count("pays").alias("payers"))
            .withColumn("conversion_rate", ratio("payers", "registered_users")))


def clan_activity(battles: DataFrame) -> DataFrame:
    """Battle events, distinct players and distinct matches per clan and day.

    Clan names are trimmed (some arrive with stray spaces); rows without a
    clan are left out.
    """
    clan = F.trim(F.col("clan_name"))
    return (battles.where(clan.isNotNull() & (clan != ""))
            .groupBy(utc_date("event_timestamp").alias("event_date"), clan.alias("clan_name"))
            .agg(F.count_distinct("event_uuid").alias("battle_count"),
                 F.count_distinct("user_id").alias("player_count"),
                 F.count_distinct("multiplayer_battle_id").alias("match_count")))


def approx_daily_actives(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users per date (relative standard deviation ``rsd``)."""
    return (sessions.groupBy(utc_date("event_timestamp").alias("activity_date"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("estimated_users"),
                 F.count(F.lit(1)).alias("exact_sessions")))


def battles_per_player_quantiles(battles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per date: players, and approximate p50/p90/p99 of battles per player (rank error 1/accuracy)."""
    per_player = (battles.where(F.col("user_id").isNotNull())
                  .groupBy(utc_date("event_timestamp").alias("event_date"), "user_id")
                  .agg(F.count_distinct("event_uuid").alias("n")))
    q = F.percentile_approx(F.col("n").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (per_player.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("player_count"), q.alias("q"))
            .select("event_date", "player_count", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def spender_history(sessions: DataFrame) -> DataFrame:
    """Validity intervals of each user's spender flag, from its changes over time.

    Built on :func:`fleetlake.operators.intervals.change_intervals`, so a user
    with a huge session history is still processed in day-sized pieces.
    """
    rows = sessions.where(F.col("user_id").isNotNull() & F.col("user_is_spender").isNotNull())
    out = change_intervals(rows, "user_id", "event_timestamp", "event_uuid", "user_is_spender")
    return out.select("user_id", F.col("user_is_spender").alias("is_spender"), "valid_from", "valid_to")


# Queries over a source directory.

def daily_kpi_series(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return kpi_series(logs.sessions, logs.purchases)


def rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_active_user_table(GameLogs(spark, source_dir).sessions)


def cohort_retention_matrix(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return retention_matrix(logs.registrations, logs.sessions, as_of)


def user_lifetime_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifetime_revenue(GameLogs(spark, source_dir).purchases)


def top_spenders(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_revenue_users(GameLogs(spark, source_dir).purchases, 100)


def revenue_by_country_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_market(GameLogs(spark, source_dir).purchases)


def map_popularity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return map_popularity(GameLogs(spark, source_dir).battles)


def battle_mode_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return battle_modes(GameLogs(spark, source_dir).battles)


def login_failure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return login_failures(GameLogs(spark, source_dir).logins)


def ship_net_flow_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return ship_flows(GameLogs(spark, source_dir).ships)


def user_ship_holdings(spark: SparkSession, source_dir: str) -> DataFrame:
    return ship_holdings(GameLogs(spark, source_dir).ships)


def spender_flag_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return spender_flag_mismatches(logs.sessions, logs.purchases)


def new_vs_returning_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return new_vs_returning(logs.sessions, logs.registrations)


def churned_users(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return churned(GameLogs(spark, source_dir).sessions, as_of)


def net_revenue_excluding_test(spark: SparkSession, source_dir: str) -> DataFrame:
    return net_revenue(GameLogs(spark, source_dir).purchases)


def clan_activity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return clan_activity(GameLogs(spark, source_dir).battles)


def ship_tier_mix_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return ship_tier_mix(GameLogs(spark, source_dir).battles)


def payer_conversion_by_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return payer_conversion(logs.registrations, logs.purchases)


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_actives(GameLogs(spark, source_dir).sessions)


def approx_battles_per_user_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return battles_per_player_quantiles(GameLogs(spark, source_dir).battles)


def spender_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return spender_history(GameLogs(spark, source_dir).sessions)
