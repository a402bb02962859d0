"""Shared column expressions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fleetlake.functions.columns import join_key, ratio, utc_date


def test_ratio_rounds_half_up_exactly_with_large_denominators(spark):
    rows = [(Decimal("12345.66"), 2469134),   # 0.0049999959... -> 0.00
            (Decimal("12345.67"), 2469134),   # exactly 0.005   -> 0.01
            (Decimal("2.01"), 2),             # 1.005           -> 1.01
            (Decimal("-2.01"), 2),            # half away from zero
            (Decimal("5.00"), 0)]             # no divisor      -> NULL
    df = spark.createDataFrame(rows, "a decimal(28,2), b bigint")
    got = [r[0] for r in df.select(ratio("a", "b")).collect()]
    assert got == [Decimal("0.00"), Decimal("0.01"), Decimal("1.01"), Decimal("-1.01"), None]


def test_utc_date_ignores_session_zone(spark):
    # The test session runs in America/Los_Angeles; 01:30 UTC is still the same UTC date.
    ts = dt.datetime(2026, 2, 2, 1, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert df.select(utc_date("t")).first()[0] == dt.date(2026, 2, 2)


def test_join_key_concatenates_and_propagates_null(spark):
    df = spark.createDataFrame([("1", "11"), ("11", "1"), (None, "1")], "s string, u string")
    keys = [r[0] for r in df.select(join_key("s", "u")).collect()]
    assert keys == ["111", "111", None]
    sep = [r[0] for r in df.select(join_key("s", "u", "|")).collect()]
    assert sep[:2] == ["1|11", "11|1"]
