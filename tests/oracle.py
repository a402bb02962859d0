"""Comparison of a Spark query's rows with DuckDB running reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

LOGS = ("session_starts", "logins", "battles", "iap_purchases", "ship_transactions", "registrations")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LOGS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone()
        return v.astimezone(dt.timezone.utc)
    return v


def rows_of(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(source_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())


def assert_same(df, source_dir: str, sql: str) -> None:
    cols, got = rows_of(df)
    dcols, want = duck_rows(source_dir, sql)
    assert cols == dcols, (cols, dcols)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
