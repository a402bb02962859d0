"""Custom operators against brute-force versions on rows built here, odd rows included.

Every event built in this file is made up for the tests.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetlake.operators.components import connected_components
from fleetlake.operators.dedup import deduplicate_events
from fleetlake.operators.sessionize import activity_sessions
from fleetlake.plans import analytics, cohorts, quality
from fleetlake.sources.logs import GameLogs

UTC = dt.timezone.utc


def _brute_sessions(events, gap):
    out = {}
    by_user = {}
    for u, t in events:
        by_user.setdefault(u, []).append(t)
    for u, ts in by_user.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last >= gap:
                out[(u, start)] = (last + gap, n)
                start, n = t, 0
            last = t
            n += 1
        out[(u, start)] = (last + gap, n)
    return out


def test_sessionize_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 2, 1, tzinfo=UTC)
    events = []
    for u in ["a", "b", "c"]:
        t = base
        for _ in range(300):
            # Gaps straddle the 30-minute limit and hour boundaries; some are exactly 30 minutes.
            t += dt.timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 31, 45, 90, 600]))
            events.append((u, t))
    events.append(("solo", base))
    df = spark.createDataFrame(events, "user_id string, event_timestamp timestamp")
    got = {(r.user_id, r.session_start.astimezone(UTC) if r.session_start.tzinfo else r.session_start.replace(tzinfo=None).astimezone(UTC)):
           (r.session_end.astimezone(UTC), r.battle_count)
           for r in activity_sessions(df, "user_id", "event_timestamp", 30).collect()}
    want = _brute_sessions(events, dt.timedelta(minutes=30))
    assert got == want


def test_sessionize_long_continuous_session(spark):
    base = dt.datetime(2026, 2, 1, tzinfo=UTC)
    # One account playing every 20 minutes for three days: a single session across many slices.
    events = [("bot", base + dt.timedelta(minutes=20 * i)) for i in range(216)]
    df = spark.createDataFrame(events, "user_id string, event_timestamp timestamp")
    rows = activity_sessions(df, "user_id", "event_timestamp", 30).collect()
    assert len(rows) == 1 and rows[0].battle_count == 216


def _brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for u, g in pairs:
        find(u)
        groups.setdefault(g, []).append(u)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {u: find(u) for u in parent}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return {u: (c, size[c]) for u, c in comp.items()}


def test_components_match_union_find(spark, odd):
    battles = GameLogs(spark, odd).battles.select("user_id", "multiplayer_battle_id")
    pairs = [(r.user_id, r.multiplayer_battle_id) for r in battles.collect()
             if r.user_id is not None and r.multiplayer_battle_id is not None]
    want = _brute_components(pairs)
    got = {r.user_id: (r.component_id, r.component_size)
           for r in connected_components(battles, "user_id", "multiplayer_battle_id").collect()}
    assert got == want


def test_components_chain(spark):
    # A long chain needs many rounds; ids compare as strings ("10" < "9").
    pairs = [(str(i), f"m{i}") for i in range(12)] + [(str(i + 1), f"m{i}") for i in range(11)]
    df = spark.createDataFrame(pairs, "user_id string, multiplayer_battle_id string")
    got = {r.user_id: (r.component_id, r.component_size)
           for r in connected_components(df, "user_id", "multiplayer_battle_id").collect()}
    assert got == {str(i): ("0", 12) for i in range(12)}


def test_deduplicate_is_partition_independent_and_idempotent(spark, odd):
    battles = GameLogs(spark, odd).battles
    a = deduplicate_events(battles)
    b = deduplicate_events(battles.repartition(7, "user_id"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert deduplicate_events(a).count() == a.count() == battles.select("event_uuid").distinct().count()


def test_returning_user_table_picks_one_consistent_row(spark, odd):
    rows = cohorts.returning_users_dedup(spark, odd).collect()
    assert len(rows) == len({r.user_id for r in rows})
    source = {(r.user_id, r.user_is_spender, r.join_key)
              for r in cohorts.returning_users(spark, odd).collect()}
    for r in rows:
        assert (r.user_id, r.user_is_spender, r.user_join_key) in source


def test_approx_daily_actives_within_five_percent(spark, odd):
    logs = GameLogs(spark, odd)
    exact = {r.d: r.n for r in logs.sessions.groupBy(
        F.to_date(F.convert_timezone(None, F.lit("UTC"), "event_timestamp")).alias("d"))
        .agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in analytics.approx_daily_active_users(spark, odd).collect():
        assert abs(r.estimated_users - exact[r.activity_date]) <= 0.05 * exact[r.activity_date]


def test_battle_quantiles_rank_error(spark, odd):
    logs = GameLogs(spark, odd)
    per = (logs.battles.where(F.col("user_id").isNotNull())
           .groupBy(F.to_date(F.convert_timezone(None, F.lit("UTC"), "event_timestamp")).alias("d"), "user_id")
           .agg(F.count_distinct("event_uuid").alias("n")).collect())
    lists = {}
    for r in per:
        lists.setdefault(r.d, []).append(r.n)
    for r in analytics.approx_battles_per_user_quantiles(spark, odd).collect():
        values = sorted(lists[r.event_date])
        n = len(values)
        assert r.player_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_quality_report_adds_up(spark, odd):
    for r in quality.delivery_quality_report(spark, odd).collect():
        assert r.row_count == r.event_count + r.exact_copy_count + r.redelivery_count


def test_change_intervals_match_brute_force(spark):
    from fleetlake.operators.intervals import change_intervals

    rng = random.Random(3)
    base = dt.datetime(2026, 2, 1, 23, 0, tzinfo=UTC)
    rows = []
    for u in ("hot", "calm"):
        t = base
        for i in range(400 if u == "hot" else 5):
            # Steps cross midnight often; some rows share a timestamp and differ in id.
            t += dt.timedelta(minutes=rng.choice([0, 7, 55, 300, 1500]))
            rows.append((u, t, f"e{i:04d}", rng.random() < 0.3))
    df = spark.createDataFrame(rows, "user_id string, ts timestamp, uuid string, flag boolean")
    got = [(r.user_id, r.flag, r.valid_from.astimezone(UTC),
            r.valid_to.astimezone(UTC) if r.valid_to else None)
           for r in change_intervals(df, "user_id", "ts", "uuid", "flag").collect()]
    want = []
    for u in ("hot", "calm"):
        seq = sorted((t, e, f) for uu, t, e, f in rows if uu == u)
        starts = [(t, f) for i, (t, e, f) in enumerate(seq) if i == 0 or seq[i - 1][2] != f]
        for i, (t, f) in enumerate(starts):
            want.append((u, f, t, starts[i + 1][0] if i + 1 < len(starts) else None))
    assert len(got) == len(want) and set(got) == set(want)


def test_components_long_chain_settles_in_few_rounds(spark):
    # 500 users linked in a line need ~500 rounds of plain propagation; pointer
    # jumping must settle it within 30.
    n = 500
    pairs = [(f"u{i:04d}", f"m{i}") for i in range(n)] + [(f"u{i + 1:04d}", f"m{i}") for i in range(n - 1)]
    df = spark.createDataFrame(pairs, "user_id string, multiplayer_battle_id string")
    rows = connected_components(df, "user_id", "multiplayer_battle_id", max_rounds=30).collect()
    assert {(r.component_id, r.component_size) for r in rows} == {("u0000", n)} and len(rows) == n


def test_rerunning_a_merge_batch_changes_nothing(spark, odd, scratch_dir):
    from fleetlake.operators.merge import insert_new_events, read_merged
    from fleetlake.plans.incremental import MERGE_COLUMNS
    from fleetlake.functions.columns import utc_date, within

    ships = GameLogs(spark, odd).ships
    table = scratch_dir + "/merged"
    days = sorted(r[0] for r in ships.select(utc_date("collect_inserted_timestamp")).distinct().collect())
    for i, day in enumerate(days):
        insert_new_events(spark, table, ships.where(within("collect_inserted_timestamp", day, 0)), i, MERGE_COLUMNS)
    before = sorted(map(tuple, read_merged(spark, table, MERGE_COLUMNS).collect()))
    k = len(days) // 2
    insert_new_events(spark, table, ships.where(within("collect_inserted_timestamp", days[k], 0)), k, MERGE_COLUMNS)
    after = sorted(map(tuple, read_merged(spark, table, MERGE_COLUMNS).collect()))
    assert after == before
    assert len(before) == ships.select("event_uuid").distinct().count()
