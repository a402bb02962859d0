"""Publishing the KPI views, the full daily refresh and the headline backfill."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetlake.plans import headline as h
from fleetlake.plans import per_user as u
from fleetlake.plans.layers import (
    StarLogs, run_id_for, store_for, build_cleaned, build_raw, build_star,
)
from fleetlake.sources.logs import GameLogs

KpiView = Callable[[GameLogs, object], DataFrame]


def _grain(logs: GameLogs) -> DataFrame:
    return h.grain_of(logs)


def _active(logs, as_of, days, period):
    return h.active_user_count(logs.sessions, as_of, days)


def _new(logs, as_of, days, period):
    return h.new_user_count(logs.sessions, logs.registrations, as_of, days)


def _revenue(logs, as_of, days, period):
    return h.fact_revenue(_grain(logs), as_of, days, f"revenue_{period}")


def _spenders(logs, as_of, days, period):
    # The monthly view keeps its historical column name.
    column = "spenders_weekly" if period == "monthly" else f"spenders_{period}"
    return h.spender_count(logs.sessions, as_of, days, column)


def _arpu(logs, as_of, days, period):
    return h.revenue_per_user(_grain(logs), as_of, days, period)


def _arrpu(logs, as_of, days, period):
    return h.revenue_per_spender(_grain(logs), as_of, days, period)


def _retention(logs, as_of, days, prefix):
    return h.retention_rate(logs.sessions, logs.registrations, logs.battles, as_of, days, prefix)


def _conversion(logs, as_of, days, prefix):
    return h.conversion_rate(logs.sessions, logs.registrations, logs.purchases, as_of, days)


def _bind(fn, days: int, label: str) -> KpiView:
    return lambda logs, as_of: fn(logs, as_of, days, label)


# The headline KPIs: one row each, keyed by view name.
HEADLINE_VIEWS: dict[str, KpiView] = {}
for _family, _fn in (("active_users", _active), ("new_users", _new), ("revenue", _revenue),
                     ("spenders", _spenders), ("arpu", _arpu), ("arrpu", _arrpu)):
    for _period, _days in h.PERIODS.items():
        HEADLINE_VIEWS[f"{_family}_{_period}"] = _bind(_fn, _days, _period)
for _prefix, _days in h.RETENTION_PERIODS.items():
    HEADLINE_VIEWS[f"{_prefix}_retention_rate"] = _bind(_retention, _days, _prefix)
HEADLINE_VIEWS["seven_day_conversion_rate"] = _bind(_conversion, 7, "seven_day")

# The scheduled per-user and per-ship views.
DETAIL_VIEWS: dict[str, KpiView] = {
    "user_ship_table": lambda logs, a: u.ship_quantities(_grain(logs), logs.ships),
    "daily_ship_table": lambda logs, a: u.ship_quantities(_grain(logs), logs.ships, purchases_only=True),
    "battle_amount_reg_to_purchase": lambda logs, a: u.battle_amount_between(_grain(logs), logs.battles),
    "login_amount_reg_to_purchase": lambda logs, a: u.login_amount_between(_grain(logs)),
    "day_amount_reg_to_purchase": lambda logs, a: u.days_to_purchase(_grain(logs)),
    "daily_rev_per_user": lambda logs, a: u.revenue_per_active_day(_grain(logs), "daily_rev_per_user", a, 1),
    "weekly_rev_per_user": lambda logs, a: u.revenue_per_active_day(_grain(logs), "weekly_rev_per_user", a, 7),
    "monthly_rev_per_user": lambda logs, a: u.revenue_per_active_day(_grain(logs), "monthly_rev_per_user", a, 30),
    "battle_participation_active": lambda logs, a: u.battle_participation(logs.sessions, logs.battles),
}

SCHEDULED_VIEWS: dict[str, KpiView] = {**HEADLINE_VIEWS, **DETAIL_VIEWS}

#: The layer of the table store that holds published KPIs.
KPIS = "kpis"
VIEW_COUNTS = StructType([StructField("view_name", StringType()), StructField("row_count", LongType())])


def publish_views(logs: StarLogs, as_of) -> DataFrame:
    """Store every scheduled KPI's rows for ``as_of`` and show them as a temporary view of its name.

    The rows stay in the table store as ``kpis.<view name>``, where other sessions read them:
    ``store.read("kpis", "arpu_weekly", "2026-03-02")``. Publishing again replaces the views.
    Returns each view's row count.
    """
    tables = [(make(logs, as_of), KPIS, name) for name, make in SCHEDULED_VIEWS.items()]
    records = logs.store.write_all(tables, logs.run_id)
    for (_, name), record in records.items():
        logs.spark.read.parquet(record["path"]).createOrReplaceTempView(name)
    return logs.spark.createDataFrame([(name, r["row_count"]) for (_, name), r in records.items()], VIEW_COUNTS)


def kpi_calculations(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Publish the 31 scheduled KPI views over the star schema: ``view_name, row_count``."""
    store, run = store_for(spark, source_dir, root), run_id_for(as_of)
    build_raw(spark, source_dir, store, run)
    build_cleaned(spark, store, run)
    build_star(spark, store, run)
    return publish_views(StarLogs(spark, store, run), as_of)


def daily_full_refresh(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Raw, cleaned and star layers, then the views, for one day: ``layer, name, row_count``.

    Restarting a stopped run resumes from the committed tables; a second full
    run rewrites nothing and returns the same rows.
    """
    store, run = store_for(spark, source_dir, root), run_id_for(as_of)
    raw = build_raw(spark, source_dir, store, run).select(
        F.lit("raw").alias("layer"), F.col("source").alias("name"), "row_count")
    cleaned = spark.createDataFrame(build_cleaned(spark, store, run), "name string, row_count bigint")
    star = spark.createDataFrame(build_star(spark, store, run), "name string, row_count bigint")
    views = publish_views(StarLogs(spark, store, run), as_of)
    return (raw
            .unionByName(cleaned.select(F.lit("cleaned").alias("layer"), "name", "row_count"))
            .unionByName(star.select(F.lit("star").alias("layer"), "name", "row_count"))
            .unionByName(views.select(F.lit("views").alias("layer"),
                                      F.col("view_name").alias("name"), "row_count")))


def headline_metrics(logs: GameLogs, as_of) -> DataFrame:
    """The 22 headline KPIs for one ``as_of`` in long form: ``metric, value``."""
    parts = []
    for name, make in HEADLINE_VIEWS.items():
        df = make(logs, as_of)
        parts.append(df.select(F.explode(F.array(*[
            F.struct(F.lit(f"{name}.{c}").alias("metric"), F.col(c).cast("decimal(38,2)").alias("value"))
            for c in df.columns])).alias("m")).select("m.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
