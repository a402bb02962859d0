"""Streams stopped and resumed give the same tables as one pass over everything."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.operators.merge import earliest_delivery
from fleetlake.sources.logs import read_log
from fleetlake.streaming import jobs
from tests.oracle import assert_same


def _land(spark, source_dir, landing, name, parts, first, last):
    """Copy arrival-ordered slices [first, last) of a log into the landing folder as separate files."""
    log = read_log(spark, source_dir, name)
    order = "collect_inserted_timestamp" if "collect_inserted_timestamp" in log.columns else "event_timestamp"
    ranked = log.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order, "event_uuid")))
    for i in range(first, last):
        (ranked.where(F.col("_slice") == i + 1).drop("_slice").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(landing, f"_tmp{i}")))
        src = os.path.join(landing, f"_tmp{i}")
        part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.rename(os.path.join(src, part), os.path.join(landing, f"{name}-{i:03d}.parquet"))


def test_battle_ingest_resumes_exactly_once(spark, sf001, scratch_dir):
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "tables")
    os.makedirs(landing)
    _land(spark, sf001, landing, "battles", 6, 0, 3)
    jobs.ingest_battles(spark, landing, root=root, max_files_per_trigger=1).count()
    _land(spark, sf001, landing, "battles", 6, 3, 6)
    resumed = jobs.ingest_battles(spark, landing, root=root, max_files_per_trigger=2)
    again = jobs.ingest_battles(spark, landing, root=root)
    want = earliest_delivery(read_log(spark, sf001, "battles"), jobs.INGEST_COLUMNS)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, want.select(*jobs.INGEST_COLUMNS).collect()))
    assert again.count() == resumed.count()


def test_hourly_and_revenue_streams_resume(spark, sf001, scratch_dir):
    from fleetlake.plans.reference_sql import reference_sql

    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "tables")
    os.makedirs(landing)
    _land(spark, sf001, landing, "battles", 4, 0, 2)
    _land(spark, sf001, landing, "iap_purchases", 4, 0, 2)
    jobs.hourly_battles(spark, landing, root=root, max_files_per_trigger=1).count()
    jobs.daily_revenue(spark, landing, root=root, max_files_per_trigger=1).count()
    _land(spark, sf001, landing, "battles", 4, 2, 4)
    _land(spark, sf001, landing, "iap_purchases", 4, 2, 4)
    assert_same(jobs.hourly_battles(spark, landing, root=root, max_files_per_trigger=1), sf001,
                reference_sql("streaming_hourly_battles"))
    assert_same(jobs.daily_revenue(spark, landing, root=root, max_files_per_trigger=1), sf001,
                reference_sql("streaming_daily_revenue"))


def test_purchases_after_battles_resume(spark, odd, scratch_dir):
    from fleetlake.plans.reference_sql import reference_sql

    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "tables")
    os.makedirs(landing)
    for first, last in ((0, 2), (2, 4)):
        _land(spark, odd, landing, "battles", 4, first, last)
        _land(spark, odd, landing, "iap_purchases", 4, first, last)
        found = jobs.purchases_after_battles(spark, landing, root=root, max_files_per_trigger=1)
    assert_same(found, odd, reference_sql("streaming_purchases_after_battle"))
    battles = read_log(spark, odd, "battles")
    late = battles.where("collect_inserted_timestamp > event_timestamp + INTERVAL 48 HOURS").count()
    assert jobs.too_late_battles(spark, landing, root) == late > 0
