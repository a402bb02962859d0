"""Properties that hold on any input: window nesting, disjoint populations, bounded rates."""

from pyspark.sql import functions as F

from fleetlake.plans import analytics, cohorts, headline
from fleetlake.sources.logs import GameLogs


def _first(df):
    return df.first()[0]


def test_windows_nest(spark, odd):
    counts = [_first(q(spark, odd)) for q in (headline.active_users_daily, headline.active_users_weekly,
                                              headline.active_users_monthly)]
    assert counts == sorted(counts)


def test_returning_users_never_registered(spark, odd):
    regs = GameLogs(spark, odd).registrations.select("user_id")
    assert cohorts.returning_users(spark, odd).join(regs, "user_id", "left_semi").count() == 0


def test_cohort_rates_are_shares(spark, odd):
    for r in cohorts.cohort_retention(spark, odd).collect() + cohorts.cohort_conversion(spark, odd).collect():
        rate = r[-1]
        assert rate is None or 0 <= rate <= 1


def test_rolling_counts_nest(spark, odd):
    for r in analytics.rolling_active_users(spark, odd).collect():
        assert r.dau <= r.wau <= r.mau


def test_split_active_users_add_up(spark, odd):
    split = {r.activity_date: r.new_active + r.returning_active
             for r in analytics.new_vs_returning_daily(spark, odd).collect()}
    s = GameLogs(spark, odd).sessions.where(F.col("user_id").isNotNull())
    daily = {r.d: r.n for r in s.groupBy(F.to_date(F.convert_timezone(None, F.lit("UTC"), "event_timestamp")).alias("d"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert split == daily
