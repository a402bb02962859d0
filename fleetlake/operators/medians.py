"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def medians(df: DataFrame, group: str, value: str, width: int) -> DataFrame:
    """``group`` and the exact ``median`` of its whole-numbered values, the mean of the two middle ones if even.

    Rows are counted by value before they are shuffled, then by ranges of ``width`` values. Running sums over
    the ranges tell which hold the middle; only the values of these are put in order.
    """
    values = df.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "range", F.floor(F.col("v") / width))
    ranges = values.groupBy(group, "range").agg(F.sum("n").alias("n")).selectExpr(
        f"`{group}`", "range", "n", f"sum(n) over (partition by `{group}` order by range) - n as below",
        f"sum(n) over (partition by `{group}`) as total")
    middle = ranges.where("below < total div 2 + 1 and below + n >= (total + 1) div 2").drop("n")
    ranked = values.join(middle, [group, "range"]).selectExpr(
        f"`{group}`", "v", "total", "n", f"below + sum(n) over (partition by `{group}`, range order by v) as upto")
    held = ranked.where("upto - n < total div 2 + 1 and upto >= (total + 1) div 2")
    return held.groupBy(group).agg(((F.min("v") + F.max("v")) / 2).alias("median"))
