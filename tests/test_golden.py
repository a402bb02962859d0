"""A hand-sized fixture with known answers: window edges, fan-out, a future session,
a purchase whose session is missing, and rates above 1. All rows are made up for
this test; as_of is 2024-01-31."""

import datetime as dt
from decimal import Decimal

import pytest

from fleetlake.plans import analytics, cohorts, headline, per_user
from fleetlake.sources.logs import GameLogs
from fleetlake.sources.schemas import LOG_SCHEMAS

AS_OF = "2024-01-31"
UTC = dt.timezone.utc


def _day(md: str) -> dt.datetime:
    y, rest = (int(md[:4]), md[5:]) if len(md) > 5 else (2024, md)
    m, d = map(int, rest.split("-"))
    return dt.datetime(y, m, d, 12, 0, tzinfo=UTC)


def _frame(spark, log, rows):
    schema = LOG_SCHEMAS[log]
    full = []
    for i, r in enumerate(rows):
        rec = {f.name: None for f in schema.fields}
        rec.update(r)
        rec.setdefault("event_uuid", f"{log}-{i}")
        rec["event_uuid"] = rec["event_uuid"] or f"{log}-{i}"
        rec["collect_inserted_timestamp"] = rec.get("event_timestamp")
        full.append(tuple(rec[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def logs(spark):
    sessions = [(1, 1, "01-01", False), (2, 1, "01-02", True), (3, 1, "01-30", True), (4, 2, "01-24", False),
                (5, 2, "01-31", False), (6, 3, "01-23", False), (7, 3, "01-31", True),
                (8, 4, "2023-12-31", False), (9, 5, "02-01", False), (10, 7, "01-29", False),
                (11, 8, "01-24", False), (12, 9, "01-01", False)]
    battles = [(101, 1, 1, "01-01"), (102, 2, 1, "01-02"), (103, 2, 1, "01-02"), (104, 3, 1, "01-30"),
               (105, 3, 1, "01-30"), (106, 4, 2, "01-24"), (107, 5, 2, "01-31"), (108, 6, 3, "01-23"),
               (109, 7, 3, "01-31")]
    purchases = [(2, 1, "01-04", "10.00"), (3, 1, "01-30", "5.00"), (5, 2, "01-31", "2.50"),
                 (7, 3, "01-30", "1.25"), (99, 1, "01-30", "100.00")]
    ships = [(3, 1, "01-30", "a", -100), (3, 1, "01-30", "b", 40), (5, 2, "01-31", "a", -70),
             (7, 3, "01-31", None, -5), (7, 3, "01-31", "b", -20)]
    frames = {
        "session_starts": _frame(spark, "session_starts", [
            {"session_id": str(s), "user_id": str(u), "event_timestamp": _day(d), "user_is_spender": sp,
             "event_id": s} for s, u, d, sp in sessions]),
        "registrations": _frame(spark, "registrations", [
            {"user_id": str(u), "event_timestamp": _day(d), "event_id": i}
            for i, (u, d) in enumerate([(1, "01-01"), (2, "01-24"), (6, "01-30"), (7, "01-29")])]),
        "logins": _frame(spark, "logins", [
            {"user_id": str(u), "event_timestamp": _day(d), "login_successful": True, "event_id": i}
            for i, (u, d) in enumerate([(1, "01-01"), (1, "01-02"), (2, "01-24"), (2, "01-31"), (3, "01-23")])]),
        "battles": _frame(spark, "battles", [
            {"event_id": e, "session_id": str(s), "user_id": str(u), "event_timestamp": _day(d),
             "multiplayer_battle_id": f"m{e}"} for e, s, u, d in battles]),
        "iap_purchases": _frame(spark, "iap_purchases", [
            {"session_id": str(s), "user_id": str(u), "event_timestamp": _day(d), "usd_cost": Decimal(c),
             "event_id": str(i)} for i, (s, u, d, c) in enumerate(purchases)]),
        "ship_transactions": _frame(spark, "ship_transactions", [
            {"session_id": str(s), "user_id": str(u), "event_timestamp": _day(d), "ship_name": n,
             "sc_amount": a, "event_id": i, "transaction_id": f"t{i}"}
            for i, (s, u, d, n, a) in enumerate(ships)]),
    }
    return GameLogs(spark, "unused", _cache=frames)


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0])


def _by_user(df):
    return {r[0]: r[1] for r in df.collect()}


def test_headline(logs):
    g = logs.grain()
    assert [_one(headline.active_user_count(logs.sessions, AS_OF, n))[0] for n in (1, 7, 30)] == [4, 6, 7]
    assert [_one(headline.new_user_count(logs.sessions, logs.registrations, AS_OF, n))[0]
            for n in (1, 3, 7, 30)] == [2, 3, 3, 3]
    assert [_one(headline.fact_revenue(g, AS_OF, n, "r"))[0] for n in (1, 7, 30)] == \
        [Decimal("25.00"), Decimal("25.00"), Decimal("45.00")]
    assert [_one(headline.spender_count(logs.sessions, AS_OF, n, "s"))[0] for n in (1, 7, 30)] == [2, 2, 2]
    assert [_one(headline.revenue_per_user(g, AS_OF, n, "p"))[2] for n in (1, 7, 30)] == \
        [Decimal("6.25"), Decimal("4.17"), Decimal("6.43")]
    assert [_one(headline.revenue_per_spender(g, AS_OF, n, "p"))[1:] for n in (1, 7, 30)] == \
        [(Decimal("22.50"), Decimal("11.25")), (Decimal("22.50"), Decimal("11.25")),
         (Decimal("42.50"), Decimal("21.25"))]
    assert [_one(headline.retention_rate(logs.sessions, logs.registrations, logs.battles, AS_OF, n, "x"))
            for n in (1, 3, 7)] == [(2, 3, Decimal("1.50")), (3, 3, Decimal("1.00")), (3, 3, Decimal("1.00"))]
    assert _one(headline.conversion_rate(logs.sessions, logs.registrations, logs.purchases, AS_OF, 7)) == \
        (3, 3, Decimal("1.00"))


def test_cohorts(logs):
    rows = {r.window_days: (r.battled_user_count, r.new_user_count)
            for r in cohorts.cohort_activity(logs.registrations, logs.battles, AS_OF, (1, 3, 7),
                                             "battled_user_count", "retention_rate").collect()}
    assert rows == {1: (0, 1), 3: (0, 2), 7: (1, 3)}
    conv = cohorts.cohort_activity(logs.registrations, logs.purchases, AS_OF, (7,), "buyer_count", "r").first()
    assert (conv.buyer_count, conv.new_user_count) == (1, 3)
    assert cohorts.returning_user_rows(logs.sessions, logs.registrations).count() == 6
    assert cohorts.returning_user_table(logs.sessions, logs.registrations).count() == 5
    r7 = {r.user_id: r.revenue for r in cohorts.revenue_per_user_window(logs.purchases, AS_OF).collect()
          if r.window_days == 7}
    assert r7 == {"1": Decimal("105.00"), "2": Decimal("2.50"), "3": Decimal("1.25")}
    total = cohorts.session_event_summary(logs.sessions, logs.battles, logs.purchases, logs.ships) \
        .agg({"revenue": "sum"}).first()[0]
    assert total == Decimal("18.75")


def test_fact_grain_and_ships(logs):
    g = logs.grain()
    assert g.agg({"fact_rows": "sum"}).first()[0] == 17
    ships = {tuple(r)[:3]: r.ship_quantity for r in per_user.ship_quantities(g, logs.ships).collect()}
    d30, d31 = dt.date(2024, 1, 30), dt.date(2024, 1, 31)
    assert ships == {("1", "a", d30): 2, ("1", "b", d30): 2, ("2", "a", d31): 1, ("3", "b", d31): 1}
    bought = {tuple(r)[:3] for r in per_user.ship_quantities(g, logs.ships, purchases_only=True).collect()}
    assert bought == set(ships) - {("1", "b", d30)}
    ranks = {(r.event_date, r.ship_name): (r.purchase_rank, r.sale_rank)
             for r in cohorts.ship_popularity(logs.ships).collect()}
    assert ranks == {(d30, "a"): (1, 2), (d30, "b"): (2, 1), (d31, "a"): (1, 1), (d31, "b"): (1, 1)}


def test_per_user(logs):
    g = logs.grain()
    assert _by_user(per_user.battle_amount_between(g, logs.battles)) == {"1": 2, "2": 1}
    assert _by_user(per_user.login_amount_between(g)) == {"1": 2, "2": 1}
    assert _by_user(per_user.days_to_purchase(g)) == {"1": 2, "2": 0, "3": -1}
    def money(d):
        return {k: Decimal(v) for k, v in d.items()}

    assert _by_user(per_user.revenue_per_active_day(g, "x")) == money({"1": "13.33", "2": "1.25", "3": "1.25"})
    assert _by_user(per_user.revenue_per_active_day(g, "x", AS_OF, 1)) == money({"1": "20.00", "2": "2.50", "3": "2.50"})
    assert _by_user(per_user.revenue_per_active_day(g, "x", AS_OF, 7)) == money({"1": "20.00", "2": "1.25", "3": "2.50"})
    assert _by_user(per_user.new_user_battle_count(g, logs.battles, logs.registrations, 1)) == {"1": 1, "2": 1}
    assert _by_user(per_user.new_user_battle_count(g, logs.battles, logs.registrations, 3)) == {"1": 3, "2": 1}
    assert _by_user(per_user.new_user_battle_count(g, logs.battles, logs.registrations, 14)) == {"1": 3, "2": 2}
    assert _by_user(per_user.battle_participation(logs.sessions, logs.battles)) == \
        {"1": 5, "2": 2, "3": 2, "4": 0, "5": 0, "7": 0, "8": 0, "9": 0}


def test_payer_conversion_and_tier_mix(spark):
    users = _frame(spark, "registrations", [
        {"user_id": user, "event_timestamp": _day(day), "platform": platform} for user, day, platform in
        [("1", "01-03", " Android\n"), ("1", "01-09", "ios"), ("2", "01-01", "android"), ("3", "01-07", "ANDROID"),
         ("4", "01-08", None), (None, "01-08", "ios")]])
    paid = _frame(spark, "iap_purchases", [
        {"user_id": user, "event_timestamp": _day(day), "usd_cost": Decimal(cost), "is_sandbox": sandbox} for user, day, cost, sandbox in
        [("1", "01-09", 5, None), ("1", "01-09", 5, False), ("2", "01-08", 5, False), ("3", "01-07", 5, True), ("3", "01-07", -5, False),
         ("4", "01-08", 1, False), (None, "01-08", 5, False)]])
    found = {tuple(r) for r in analytics.payer_conversion(users, paid).collect()}
    assert found == {(dt.date(2024, 1, 1), "android", 3, 1, Decimal("0.33")), (dt.date(2024, 1, 8), None, 1, 1, Decimal("1.00"))}

    battles = _frame(spark, "battles", [
        {"event_uuid": event, "event_timestamp": _day("01-03"), "ship_tier": tier, "multiplayer_battle_mode": "duel"}
        for event, tier in [("a", 1), ("a", 1), ("b", 1), ("b", None)]])
    assert {tuple(r) for r in analytics.ship_tier_mix(battles).collect()} == {
        (dt.date(2024, 1, 3), 1, "duel", 2), (dt.date(2024, 1, 3), None, "duel", 1)}
