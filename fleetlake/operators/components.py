"""Connected components of a bipartite user-match graph, by label propagation.

Users are linked when they share a match. Rather than emitting every pair of
players of a match (quadratic in the match size), each round sends every
user's current label to its matches and back: a match takes the smallest label
of its players, and a user the smallest label of its matches. Every round is
two aggregations over the (user, match) edge list, plus one pointer-jumping
join that lets a node adopt its label's label. The loop stops when no label
changes; with the jumps the number of rounds grows roughly with the logarithm
of the longest chain, not with the graph's size. Each round's labels are written with ``checkpoint()`` to the
session's checkpoint directory, which cuts the lineage and survives the loss
of an executor.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import shared_folder


def connected_components(edges: DataFrame, node: str, group: str,
                         max_rounds: int | None = None) -> DataFrame:
    """Per node: ``component_id`` (smallest node id of its component) and ``component_size``.

    ``edges`` holds (node, group) memberships; nodes sharing a group are linked.
    Ids compare as strings. Rounds go on until no label changes; with ``max_rounds``, needing more is an error.
    """
    shared_folder(edges.sparkSession)
    e = edges.select(F.col(node).alias("n"), F.col(group).alias("g")) \
        .where(F.col("n").isNotNull() & F.col("g").isNotNull()).distinct().checkpoint()
    labels = e.select("n").distinct().withColumn("label", F.col("n")).checkpoint()
    for i in count() if max_rounds is None else range(max_rounds):
        group_label = e.join(labels, "n").groupBy("g").agg(F.min("label").alias("gl"))
        proposed = (e.join(group_label, "g").groupBy("n").agg(F.min("gl").alias("pl")))
        hop = (labels.join(proposed, "n", "left")
               .select("n", F.least("label", F.coalesce("pl", "label")).alias("label"),
                       F.col("label").alias("_old")))
        # Pointer jumping: a node also takes its label's own label. Labels always
        # name a node of the same component, so this only shortens the chains
        # that propagation would otherwise walk one hop per round.
        via = hop.select(F.col("n").alias("_ln"), F.col("label").alias("_ll"))
        new = (hop.join(via, hop["label"] == via["_ln"], "left")
               .select("n", F.least("label", F.coalesce("_ll", "label")).alias("label"), "_old")
               .withColumn("changed", F.col("label") < F.col("_old")).drop("_old"))
        new = new.checkpoint()
        changed = new.where(F.col("changed")).limit(1).count()
        labels = new.select("n", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("n").alias(node), F.col("label").alias("component_id"), "component_size")
