"""Bots stand out from all other accounts, hidden ships are found again, and sketches count any range."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.asof import latest_before
from fleetlake.operators.medians import medians
from fleetlake.plans import incremental, players
from fleetlake.sources.logs import GameLogs
from fleetlake.sources.tables import TableStore


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_bot_ranks_first_and_few_are_suspected(spark, data, request):
    source = request.getfixturevalue(data)
    rows = players.bot_account_detection(spark, source).orderBy(F.desc("suspicion_score")).collect()
    events = GameLogs(spark, source).battles.where("user_id is not null").groupBy("user_id").agg(F.count_distinct("event_uuid"))
    assert {r.user_id: r.battle_count for r in rows} == dict(events.collect())
    assert rows[0].user_id == "424242424" and rows[0].is_suspected and 0 <= rows[-1].suspicion_score < rows[0].suspicion_score <= 1
    suspected = [r.is_suspected for r in rows]
    assert suspected == sorted(suspected, reverse=True) and sum(suspected) < len(rows) / 10


def test_an_account_with_far_more_battles_is_suspected_however_calmly_it_plays(spark):
    # Made-up accounts: the first plays one battle an hour, the others theirs all at once.
    start = dt.datetime(2026, 2, 1)
    rows = [("calm", f"c{i}", f"s{i}", start + dt.timedelta(hours=2 * i)) for i in range(51)]
    rows += [(f"u{u}", f"{u}-{i}", f"{u}", start + dt.timedelta(minutes=i)) for u in range(49) for i in range(10)]
    battles = spark.createDataFrame(rows, "user_id string, event_uuid string, session_id string, event_timestamp timestamp")
    best = players.suspicion(players.play_traits(battles, battles)).orderBy(F.desc("suspicion_score")).collect()
    assert [r.user_id for r in best if r.is_suspected] == ["calm"] == [best[0].user_id]
    assert players.suspicion(players.play_traits(battles.limit(0), battles)).count() == 0


def test_hidden_ships_are_found_more_often_than_by_chance(spark, sf001):
    logs = GameLogs(spark, sf001)
    owned = players.own_ships(logs.ships, logs.battles).withColumn("ships", F.sort_array("ships")).where("size(ships) > 1")
    hidden = owned.withColumn("hidden", F.element_at("ships", (F.pmod(F.xxhash64("user_id"), F.size("ships")) + 1).cast("int")))
    rest = hidden.select("user_id", F.array_remove("ships", F.col("hidden")).alias("ships"))
    found = players.recommend_ships(rest, logs.ships).join(hidden.select("user_id", F.col("hidden").alias("ship_id")), ["user_id", "ship_id"])
    ships = logs.ships.select("ship_id").distinct().count()
    chance = rest.agg(F.sum(F.least(F.lit(1.0), 5 / (ships - F.size("ships"))))).first()[0]
    assert found.count() > 1.1 * chance


def test_recommendations_are_ships_that_a_player_lacks(spark):
    ships = spark.createDataFrame([(u, s) for u, own in {"a": "xyz", "b": "xy", "c": "x", "d": "uvwxyz"}.items() for s in own]
                                  + [("e", None), (None, "x")], "user_id string, ship_id string")
    battles = spark.createDataFrame([("f", "only played"), ("c", None)], "user_id string, ship_id string")
    rows = players.recommend_ships(players.own_ships(ships, battles), ships).orderBy("user_id", "rank").collect()
    got = {u: [r for r in rows if r.user_id == u] for u in "abcdef"}
    assert {u: len(r) for u, r in got.items()} == {"a": 3, "b": 4, "c": 5, "d": 0, "e": 5, "f": 5}
    assert got["c"][0].ship_id == "y" and got["e"][0].ship_id == "x" and [r.rank for r in got["e"]] == [1, 2, 3, 4, 5]
    assert all(a.score >= b.score for r in got.values() for a, b in zip(r, r[1:]))


def test_sketches_count_every_range_and_only_changed_dates_are_rewritten(spark, odd, scratch_dir):
    store = TableStore(spark, scratch_dir)
    sessions = GameLogs(spark, odd).sessions
    day = F.to_date(F.convert_timezone(None, F.lit("UTC"), "event_timestamp"))
    some = sessions.where(~day.isin([dt.date(2026, 2, 7), dt.date(2026, 2, 20)]))
    incremental.maintain_daily_sketches(some.where(day < dt.date(2026, 2, 25)), store)
    before = store.runs("sketches", "active_users")
    sketches = incremental.maintain_daily_sketches(some, store)
    after = store.runs("sketches", "active_users")
    assert len(after) > len(before) and all(after[d] == r for d, r in before.items())
    users = {}
    for d, u in some.select(day, "user_id").distinct().collect():
        users.setdefault(d, set()).add(u)
    rows = incremental.players_of_ranges(sketches).collect()
    n = (max(users) - min(users)).days + 1
    assert len(rows) == n * (n + 1) // 2
    for r in rows:
        exact = len(set().union(*(u for d, u in users.items() if r.from_date <= d <= r.to_date)) - {None})
        assert abs(r.estimated_users - exact) <= 0.05 * exact


def test_latest_before_matches_brute_force(spark):
    chance, start = random.Random(2), dt.datetime(2026, 2, 1)
    # Made-up rows with ties, a key of half of all rows, and missing keys.
    at = lambda: start + dt.timedelta(minutes=20 * chance.randrange(400))
    key = lambda: chance.choice(["hot", "hot", "a", "b", None])
    states = [(key(), at(), i, chance.choice([None, 1, 2])) for i in range(300)]
    events = [(i, key(), at()) for i in range(300)] + [(999, "unknown", start)]
    got = latest_before(spark.createDataFrame(events, "id int, k string, at timestamp"),
                        spark.createDataFrame(states, "k string, at timestamp, n int, v int"), "k", "at", ["n"])
    for r in got.collect():
        earlier = [s[1:] for s in states if s[0] == r.k and r.k is not None and s[1] <= r["at"]]
        want = max(earlier, key=lambda s: s[:2]) if earlier else None
        assert (tuple(r.state) if r.state else None) == want
    assert got.count() == len(events)


def test_medians_match_a_sorted_list(spark):
    chance = random.Random(4)
    groups = {g: [chance.choice([0, 0, chance.randrange(5000)]) for _ in range(n)] for g, n in enumerate((1, 2, 3, 10, 301, 500))}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g int, v long")
    middle = lambda v: (sorted(v)[(len(v) - 1) // 2] + sorted(v)[len(v) // 2]) / 2
    assert dict(medians(rows, "g", "v", 100).collect()) == {g: middle(v) for g, v in groups.items()}
