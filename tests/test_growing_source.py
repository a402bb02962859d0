"""Builds over a source that grows between runs, and builds that run at the same time."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.columns import utc_date
from fleetlake.plans import incremental, layers, quality, views
from fleetlake.sources.logs import GameLogs
from fleetlake.sources.schemas import LOG_NAMES
from tests.conftest import data_root


@pytest.fixture()
def source(spark, scratch_dir):
    """A folder of logs and a function that adds the rows of given dates to them."""
    logs = GameLogs(spark, os.path.join(data_root(), "sf0.001"))

    def add(since: str, until: str) -> None:
        for name in LOG_NAMES:
            log = logs.log(name)
            at = "collect_inserted_timestamp" if "collect_inserted_timestamp" in log.columns else "event_timestamp"
            log.where(utc_date(at).between(F.lit(since).cast("date"), F.lit(until).cast("date"))).write.mode(
                "append").parquet(f"{scratch_dir}/logs/{name}.parquet")

    return f"{scratch_dir}/logs", add


def test_builds_follow_the_source(spark, source, scratch_dir):
    folder, add = source
    root = scratch_dir + "/tables"
    for dates in (("2026-02-01", "2026-02-10"), ("2026-02-08", "2026-03-20")):
        add(*dates)
        logs = GameLogs(spark, folder)
        raw = {r.source: r.row_count for r in layers.raw_tables_ingestion(spark, folder, root=root).collect()}
        assert raw == {name: logs.log(name).count() for name in LOG_NAMES}
        cleaned = dict(map(tuple, layers.dwh_layer_build(spark, folder, root=root).collect()))
        assert cleaned["battles"] == raw["battles"]
        fresh = quality.quarantine_bad_events(spark, folder, root=f"{root}-{dates[0]}").count()
        assert quality.quarantine_bad_events(spark, folder, root=root).count() == fresh


def test_incremental_jobs_take_in_late_and_new_rows(spark, source, scratch_dir):
    folder, add = source
    root = scratch_dir + "/tables"
    for dates in (("2026-02-03", "2026-02-12"), ("2026-02-12", "2026-03-20"), ("2026-02-01", "2026-02-02")):
        add(*dates)
        for job in (incremental.incremental_event_merge, incremental.user_profile_upsert):
            found = job(spark, folder, root=root)
            whole = job(spark, folder, root=f"{root}-{dates[0]}")
            assert found.count() == whole.count()
            assert found.exceptAll(whole).isEmpty()
    ships = GameLogs(spark, folder).ships
    merged = incremental.incremental_event_merge(spark, folder, root=root)
    assert merged.count() == ships.select("event_uuid").distinct().count()


def test_concurrent_builds(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    builds = [layers.dwh_layer_build, layers.bi_layer_build, views.kpi_calculations, views.daily_full_refresh]
    with ThreadPoolExecutor(4) as pool:
        rows = list(pool.map(lambda build: build(spark, folder, root=scratch_dir).count(), builds))
    assert rows[2] == 31 and min(rows) > 0
