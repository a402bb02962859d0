"""Column expressions shared by the queries.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Dates are UTC calendar dates whatever the session time zone,
and window bounds are literal instants so that they reach the Parquet scan as
pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake import DEFAULT_AS_OF

MONEY_SUM = "decimal(28,2)"
RATIO = "decimal(36,2)"
UTC = dt.timezone.utc


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(as_of: str | dt.date | None) -> dt.date:
    """Parse an ``as_of`` parameter (ISO string or date); None means the default."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def day_start(day: dt.date) -> dt.datetime:
    """The UTC instant at which ``day`` begins."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), _col(c)))


def since(c: str | Column, as_of, days: int) -> Column:
    """The timestamp's UTC date is on or after ``as_of - days``; no upper bound.

    This is the KPI window ``W(days)``: it spans ``days + 1`` calendar dates and
    lets future-dated rows through. Written on the bare column, it is pushed
    into the Parquet scan.
    """
    start = day_start(as_date(as_of) - dt.timedelta(days=days))
    return _col(c) >= F.lit(start)


def since_on_grain(as_of, days: int) -> Column:
    """``W(days)`` on a session grain: the timestamp bound plus the same bound on ``session_date``.

    The two are equivalent (a UTC date on or after ``d`` is an instant on or
    after ``d`` 00:00 UTC); the date form lets a grain stored partitioned by
    ``session_date`` skip whole partitions.
    """
    start = as_date(as_of) - dt.timedelta(days=days)
    return since("event_timestamp", as_of, days) & (F.col("session_date") >= F.lit(start))


def within(c: str | Column, as_of, days: int) -> Column:
    """The timestamp's UTC date lies in ``[as_of - days, as_of]``."""
    end = as_date(as_of)
    lo = day_start(end - dt.timedelta(days=days))
    hi = day_start(end + dt.timedelta(days=1))
    c = _col(c)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def not_after(c: str | Column, as_of) -> Column:
    """The timestamp's UTC date is not after ``as_of``."""
    return _col(c) < F.lit(day_start(as_date(as_of) + dt.timedelta(days=1)))


def join_key(session_id: str | Column, user_id: str | Column, separator: str = "") -> Column:
    """Session key: session id followed by user id, NULL if either is NULL.

    With the default empty separator, session 1 of user 11 and session 11 of
    user 1 share a key; pass a separator to keep them apart.
    """
    s = _col(session_id).cast("string")
    u = _col(user_id).cast("string")
    if separator:
        return F.concat(s, F.lit(separator), u)
    return F.concat(s, u)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` rounded half up to 2 decimals; NULL when dividing by 0.

    The numerator is taken as an exact decimal(28,2), so the division is exact
    decimal arithmetic (never a float) carried to 12 decimal places before the
    half-up rounding. A wider numerator would leave Spark only 6 places, and a
    second rounding could then move a result by 0.01 once denominators pass
    about ten thousand.
    """
    num = _col(numerator).cast("decimal(28,2)")
    den = _col(denominator)
    return F.round(F.try_divide(num, den), 2).cast(RATIO)


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column, NULL if all values are NULL."""
    return F.sum(_col(c)).cast(MONEY_SUM)


def is_true(c: str | Column) -> Column:
    """True only for a true boolean; NULL counts as false."""
    return F.coalesce(_col(c), F.lit(False))


def trimmed(c: str | Column) -> Column:
    """Without white space of any kind at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def folded_upper(c: str | Column) -> Column:
    return F.upper(trimmed(c))


def folded_lower(c: str | Column) -> Column:
    return F.lower(trimmed(c))


def count_if(cond: Column) -> Column:
    """Rows for which ``cond`` is true, as a bigint (0 over no rows)."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")
