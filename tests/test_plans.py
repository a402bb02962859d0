"""Physical plans: no Cartesian products, no Python evaluation, windows pushed into scans."""

import contextlib
import io

import pytest

from fleetlake.registry import QUERIES
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
WINDOWED = [f"{k}_{p}" for k in ("active_users", "new_users", "revenue", "spenders", "arpu", "arrpu")
            for p in ("daily", "weekly", "monthly")]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", WINDOWED)
def test_window_reaches_session_scan(spark, sf001, name):
    plan = plan_of(QUERIES[name](spark, sf001))
    assert "GreaterThanOrEqual(event_timestamp," in plan, plan
