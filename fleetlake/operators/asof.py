"""As-of lookups: for each event, the latest earlier row with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_before(events: DataFrame, states: DataFrame, key: str, time: str, order: list[str], slice_: str = "hour") -> DataFrame:
    """``events`` with a struct column ``state``: the latest row of ``states`` up to and including their time.

    Both tables have ``key`` and ``time``; states that share a time are ordered by ``order``. Where there
    is no state, and where ``key`` is NULL, the struct is NULL.

    A key's rows don't have to meet in one task. They are cut into slices of time (``slice_``, a unit of
    ``date_trunc``). A window over each slice finds its own states; what earlier slices leave comes from a
    window over one row a slice.
    """
    columns = [time, *order, *[c for c in states.columns if c not in (key, time, *order)]]
    event = F.struct(*[c for c in events.columns if c != key])
    state = F.struct(*columns)
    slot = F.date_trunc(slice_, F.col(time)).alias("slot")
    known = states.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    rows = known.select(F.col(key).alias("k"), slot, F.col(time).alias("t"), state.alias("state")).unionByName(
        events.where(F.col(key).isNotNull()).select(F.col(key).alias("k"), slot, F.col(time).alias("t"), event.alias("event")),
        allowMissingColumns=True)
    # Rows of equal time are in one frame of the window, so a state counts for events of its own time.
    found = rows.withColumn("own", F.expr("max(state) over (partition by k, slot order by t)"))
    left = known.groupBy(F.col(key).alias("k"), slot).agg(F.max(state).alias("last"))
    asked = events.where(F.col(key).isNotNull()).select(F.col(key).alias("k"), slot).distinct()
    before = left.unionByName(asked, allowMissingColumns=True).groupBy("k", "slot").agg(F.max("last").alias("last")).select(
        "k", "slot", F.expr("max(last) over (partition by k order by slot rows between unbounded preceding and 1 preceding)").alias("before"))
    dated = found.where("event is not null").join(before, ["k", "slot"], "left").select(
        F.col("k").alias(key), "event.*", F.coalesce("own", "before").alias("state"))
    without = events.where(F.col(key).isNull()).withColumn("state", F.lit(None).cast(dated.schema["state"].dataType))
    return dated.unionByName(without)
