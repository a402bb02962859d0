"""Layer builds: row counts, the fact's grain, views, idempotence and resume."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.columns import join_key
from fleetlake.plans import headline, layers, views
from fleetlake.sources.logs import GameLogs
from fleetlake.sources.tables import TableStore


@pytest.fixture()
def root(scratch_dir):
    return scratch_dir + "/tables"


def test_raw_ingestion_counts_and_rerun(spark, sf001, root):
    first = {r.source: r for r in layers.raw_tables_ingestion(spark, sf001, root=root).collect()}
    logs = GameLogs(spark, sf001)
    for name in first:
        df = logs.log(name)
        assert first[name].row_count == df.count()
        assert first[name].null_join_key_count == df.where(join_key("session_id", "user_id").isNull()).count()
    again = {r.source: r for r in layers.raw_tables_ingestion(spark, sf001, root=root).collect()}
    assert again == first


def test_star_layer_fact_grain(spark, sf001, root):
    counts = {r.table_name: r.row_count for r in layers.bi_layer_build(spark, sf001, root=root).collect()}
    logs = GameLogs(spark, sf001)
    assert counts["d_session_started_bi"] == logs.sessions.count()
    assert counts["d_multiplayer_battle_bi"] == logs.battles.count()
    expected_fact = logs.grain().agg(F.sum("fact_rows")).first()[0]
    assert counts["f_multi_ships_bi"] == expected_fact
    users = (logs.sessions.join(logs.registrations.select("user_id"), "user_id", "left_anti")
             .select("user_id").distinct().count())
    assert counts["d_user_id_bi"] == users
    store = TableStore(spark, root)
    fact = store.read("star", "f_multi_ships_bi")
    assert len(fact.columns) == 64
    # Every renamed column of the star schema is present under its star name.
    assert "session_android_join_key" in fact.columns and "in_app_usd_cost" in fact.columns


def test_views_equal_queries_and_refresh_is_idempotent(spark, sf001, root):
    first = sorted(map(tuple, views.daily_full_refresh(spark, sf001, as_of="2026-02-20", root=root).collect()))
    layers_seen = {r[0] for r in first}
    assert layers_seen == {"raw", "cleaned", "star", "views"}
    assert len([r for r in first if r[0] == "views"]) == 31
    direct = headline.arpu_weekly(spark, sf001, as_of="2026-02-20").collect()
    assert spark.table("arpu_weekly").collect() == direct
    again = sorted(map(tuple, views.daily_full_refresh(spark, sf001, as_of="2026-02-20", root=root).collect()))
    assert again == first
    store = TableStore(spark, root)
    runs = [r for r in store.commits().collect() if r.run_id == "2026-02-20"]
    assert len(runs) == len({(r.layer, r.name) for r in runs}), "a finished table was written twice"


def test_published_kpis_outlive_the_session_and_equal_their_queries(spark, sf001, root):
    counts = {r.view_name: r.row_count for r in views.kpi_calculations(spark, sf001, as_of="2026-02-25", root=root).collect()}
    store, logs = TableStore(spark.newSession(), root), GameLogs(spark, sf001)
    assert len(counts) == 31
    for name, make in views.SCHEDULED_VIEWS.items():
        stored = sorted(map(str, store.read("kpis", name, "2026-02-25").collect()))
        assert stored == sorted(map(str, make(logs, "2026-02-25").collect())), name
        assert counts[name] == len(stored), name


def test_star_fact_rows_equal_left_joins(spark, odd, root):
    from collections import Counter

    from tests.oracle import duck

    layers.bi_layer_build(spark, odd, root=root).collect()
    fact = TableStore(spark, root).read("star", "f_multi_ships_bi")
    cols = ["session_event_uuid", "multiplayer_event_uuid", "in_app_event_id", "ship_trans_event_uuid"]
    got = Counter(tuple(r) for r in fact.select(*cols).collect())
    want = Counter(duck(odd).execute("""
        WITH s AS (SELECT *, session_id || user_id AS k FROM session_starts),
             b AS (SELECT *, session_id || user_id AS k FROM battles),
             p AS (SELECT *, session_id || user_id AS k FROM iap_purchases),
             t AS (SELECT *, session_id || user_id AS k FROM ship_transactions)
        SELECT s.event_uuid, b.event_uuid, p.event_id, t.event_uuid
        FROM s LEFT JOIN b ON s.k = b.k LEFT JOIN p ON s.k = p.k LEFT JOIN t ON s.k = t.k""").fetchall())
    assert got == want


def test_quarantine_loses_and_doubles_nothing(spark, odd, root):
    from fleetlake.plans import quality

    reasons = quality.quarantine_bad_events(spark, odd, root=root)
    assert reasons.count() == reasons.select("source", "event_uuid").distinct().count()
    store = TableStore(spark, root)
    quarantined = store.read("quarantine", "quarantined_events")
    logs = GameLogs(spark, odd)
    for name in ("session_starts", "logins", "battles", "iap_purchases", "ship_transactions"):
        accepted = store.read("accepted", name).count()
        held = quarantined.where(F.col("source") == name).count()
        assert accepted + held == logs.log(name).count(), name


def test_a_busy_session_meets_its_battles_in_several_tasks(spark, odd):
    from fleetlake.operators.fact import build_fact, gold_projection
    from fleetlake.plans.common import keyed

    logs = GameLogs(spark, odd)
    busy = logs.sessions.where("session_id is not null and user_id is not null").orderBy("event_uuid").first()
    half = F.pmod(F.xxhash64("event_uuid"), F.lit(2)) == 0
    battles = logs.battles.withColumn("session_id", F.when(half, busy.session_id).otherwise(F.col("session_id"))).withColumn(
        "user_id", F.when(half, busy.user_id).otherwise(F.col("user_id")))
    tables = [gold_projection(keyed(log), name) for name, log in (
        ("session_starts", logs.sessions), ("battles", battles), ("iap_purchases", logs.purchases), ("ship_transactions", logs.ships))]
    whole, dealt = build_fact(*tables), build_fact(*tables, busy=200)
    mark = lambda fact: fact.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64(*fact.columns), F.lit(1_000_003)))).first()
    assert mark(whole) == mark(dealt)
    # Tables of this size would be sent to every task, and small partitions be put together again.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        of_busy = F.col("session_android_join_key") == busy.session_id + busy.user_id
        tasks = [fact.where(of_busy).select(F.spark_partition_id()).distinct().count() for fact in (whole, dealt)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert tasks[0] == 1 < 4 <= tasks[1]


def test_the_fact_shuffles_each_table_once(spark, odd, capsys):
    from fleetlake.operators.fact import build_fact, gold_projection
    from fleetlake.plans.common import keyed

    logs = GameLogs(spark, odd)
    # Events with one id all land in one part of a busy session; its empty parts add no rows.
    battles = logs.battles.withColumn("event_uuid", F.lit("same"))
    tables = [gold_projection(keyed(log), name) for name, log in (
        ("session_starts", logs.sessions), ("battles", battles), ("iap_purchases", logs.purchases), ("ship_transactions", logs.ships))]
    mark = lambda fact: fact.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64(*fact.columns), F.lit(1_000_003)))).first()
    assert mark(build_fact(*tables)) == mark(build_fact(*tables, busy=1))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        build_fact(*tables).explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    by_rows = [line for line in capsys.readouterr().out.splitlines() if " Exchange hashpartitioning(_k#" in line]
    assert len(by_rows) == 4


def test_stored_tables_are_compressed_with_zstd(spark, root):
    import pyarrow.dataset as ds

    store, rows = TableStore(spark, root), spark.range(3).selectExpr("id", "cast(id as string) as day")
    paths = [store.write(rows, "a", "one", "r")["path"], store.write_all([(rows, "a", "two")], "r")["a", "two"]["path"],
             store.write_runs(rows, "a", "three", "day", ["0", "1", "2"], "b")["0"]["path"]]
    for path in paths:
        found = {f.metadata.row_group(0).column(0).compression for f in ds.dataset(path).get_fragments() if f.metadata.num_row_groups}
        assert found == {"ZSTD"}, path
