"""Validity intervals of a per-key value, without sorting a key's whole history in one task.

Rows are ordered per key by a timestamp and a tie-break column. A new interval
starts at a key's first row and wherever the value differs from the previous
row's. A window over the whole key would put a very active key in one task,
so the order is cut into (key, day) slices. Each slice is compared inside
itself. A slice's first row needs only the previous slice's last value, and an
interval's end is the next change, found in the same slice or in the next
slice that has one. Those come from windows over one summary row per
(key, slice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def change_intervals(df: DataFrame, key: str, ts: str, tie: str, value: str) -> DataFrame:
    """``key, value, valid_from, valid_to`` (``valid_to`` NULL for each key's latest interval)."""
    rows = (df.select(key, ts, tie, value)
            .withColumn("_slice", F.floor(F.unix_micros(F.col(ts)) / F.lit(_MICROS_PER_DAY))))
    in_slice = Window.partitionBy(key, "_slice").orderBy(ts, tie)
    rows = rows.withColumn("_prev", F.lag(value).over(in_slice)) \
               .withColumn("_first", F.row_number().over(in_slice) == 1)

    by_slice = Window.partitionBy(key).orderBy("_slice")
    last = (rows.groupBy(key, "_slice")
            .agg(F.max_by(F.col(value), F.struct(ts, tie)).alias("_last"))
            .withColumn("_carried", F.lag("_last").over(by_slice))
            .select(key, "_slice", "_carried"))
    rows = rows.join(last, [key, "_slice"])
    before = F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_prev"))
    changes = rows.where(before.isNull() | (before != F.col(value)))

    changes = changes.withColumn("_next_here", F.lead(ts).over(in_slice))
    firsts = (changes.groupBy(key, "_slice").agg(F.min(F.struct(ts, tie)).alias("_f"))
              .withColumn("_next_slice", F.lead(F.col(f"_f.{ts}")).over(by_slice))
              .select(key, "_slice", "_next_slice"))
    return (changes.join(firsts, [key, "_slice"])
            .select(key, F.col(value), F.col(ts).alias("valid_from"),
                    F.coalesce("_next_here", "_next_slice").alias("valid_to")))
