"""Connected components of links between 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import saved


def components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id``, the smallest id it reaches, for every linked id.

    ``links`` holds two id columns; direction, repeats, loops and nulls don't matter, and ids
    without a link to another id get no row. Each round points all larger neighbours of an id at
    the smallest one, then all smaller ones, until every component is a star around its smallest
    id. Rounds grow with the logarithm of the longest chain, and each is checkpointed, so nothing
    is recomputed when an executor is lost.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = saved(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                  .where((a != b) & a.isNotNull() & b.isNotNull()).distinct())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")),
                          F.bit_xor(F.xxhash64("lo", "hi"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component_id")).union(
                stars.select("lo", "lo").distinct())
        seen = state
        ends = stars.select(F.explode(F.array(
            F.struct(F.col("hi").alias("lo"), F.col("lo").alias("to")),
            F.struct("lo", F.col("hi").alias("to")))).alias("e")).select("e.*")
        least = ends.groupBy("lo").agg(F.min("to").alias("to")).select("lo", F.least("lo", "to").alias("to"))
        stars = stars.join(least, "lo").select("hi", F.col("to").alias("lo")).distinct()
        least = stars.groupBy("hi").agg(F.min("lo").alias("to"))
        stars = stars.join(least, "hi").select(F.explode(F.array(
            F.struct("hi", F.col("to").alias("lo")),
            F.struct(F.col("lo").alias("hi"), F.col("to").alias("lo")))).alias("e")).select("e.*")
        stars = saved(stars.where("hi <> lo").distinct())
