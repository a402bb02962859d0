"""A trie of conversations' beginnings, summed up over all that follows each of them.

Every different sequence of first turns is a node. Nodes are found by digests of their turns. The trie is
cut below its busy nodes into branches of bounded size; a task holds whole branches in flat arrays, in which
a minimal perfect hash gives each digest its slot, and adds them up from the deepest turns to the top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import stored

#: Digest of the node without turns, from which all conversations start.
ROOT = bytes(16)
#: Turns below a node from which on it counts as busy, and nodes that a task holds.
BUSY, NODES_AT_ONCE = 10_000, 20_000
#: Range of conv_ids that are put together before they meet the others that end at a node.
IDS_AT_ONCE = 1024
NODE = "node binary, parent binary, depth int, conv_id long, n_convs long, own_tokens long"
TOTALS = "n_children long, n_leaves long, saved_tokens long"


class Slots:
    """A minimal perfect hash: n different 16-byte digests get the slots 0 to n - 1.

    Digests that meet no other one at their place in a table get a slot there; the rest try the next
    table. A digest is stored at its slot, so one that isn't in the set is told from those that are.
    """

    def __init__(self, digests: np.ndarray):
        self.tables, self.digest, left, given = [], np.zeros_like(digests), digests, 0
        while len(left):
            place = self._place(left, len(self.tables), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slot = np.where(alone, given + np.cumsum(alone) - 1, -1)
            self.tables.append(slot)
            self.digest[slot[place[alone[place]]]] = left[alone[place]]
            given, left = given + int(alone.sum()), left[~alone[place]]

    @staticmethod
    def _place(digests: np.ndarray, table: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] ^ digests[:, 1] * np.uint64(2 * table + 1)) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def of(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that have none."""
        slot = np.full(len(digests), -1)
        for number, table in enumerate(self.tables):
            open_ = np.flatnonzero(slot < 0)
            slot[open_] = table[self._place(digests[open_], number, len(table))]
        known = slot >= 0
        known[known] = (self.digest[slot[known]] == digests[known]).all(axis=1)
        return np.where(known, slot, -1)


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, 2)


def summed_up(table: pa.Table) -> pa.Table:
    """Nodes with n_children, n_leaves and saved_tokens of all nodes of the table below them added up.

    These columns come with what lies below but outside the table. ``parent_conv_id`` is added, null where
    the parent is elsewhere.
    """
    node, n = _digests(table["node"]), len(table)
    slots = Slots(node)
    at, parent = slots.of(node), slots.of(_digests(table["parent"]))
    scattered = lambda values: np.put(out := np.zeros(n, np.int64), at, values) or out
    up, depth, conv_id = scattered(parent), scattered(table["depth"].to_numpy()), scattered(table["conv_id"].to_numpy())
    up[depth == 0] = -1
    children, leaves, saved = (scattered(table[c].to_numpy()) for c in ("n_children", "n_leaves", "saved_tokens"))
    np.add.at(children, up[up >= 0], 1)
    saved += scattered(table["own_tokens"].to_numpy())
    leaves[children == 0] = 1
    order = np.argsort(-depth, kind="stable")
    level = np.flatnonzero(np.diff(depth[order], prepend=-1))
    for a, b in zip(level, [*level[1:], n]):
        held = order[a:b]
        held = held[up[held] >= 0]
        np.add.at(leaves, up[held], leaves[held])
        np.add.at(saved, up[held], saved[held])
    for name, values in (("n_children", children), ("n_leaves", leaves), ("saved_tokens", saved)):
        table = table.set_column(table.schema.get_field_index(name), name, pa.array(values[at]))
    above = up[at]
    return table.append_column("parent_conv_id", pa.array(conv_id[above], mask=above < 0))


def prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, depth, node, parent, chars and rest (turns from here on) of every beginning of a conversation.

    Texts are hashed before they are shuffled. A conversation's turns are then read as a stream.
    """
    text = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    turn = F.unhex(F.md5(F.concat(F.char_length(text("role")).cast("string"), F.lit(":"), text("role"), text("text"))))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", turn.alias("said"), F.char_length(text("text")).cast("long").alias("chars"))
    counted = hashed.select("*", F.expr("count(*) over (partition by conv_id)").alias("rest"))
    ordered = counted.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "said")

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, node, depth = None, ROOT, 0
        for batch in batches:
            parents, nodes, depths = [], [], []
            for conv_id, said in zip(batch["conv_id"].to_pylist(), batch["said"].to_pylist()):
                if conv_id != conv:
                    conv, node, depth = conv_id, ROOT, 0
                parents.append(node)
                node, depth = hashlib.blake2b(node + said, digest_size=16).digest(), depth + 1
                nodes.append(node)
                depths.append(depth)
            depths = np.array(depths, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(depths), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()),
                 batch["chars"], pa.array(batch["rest"].to_numpy() - depths + 1)],
                ["conv_id", "depth", "node", "parent", "chars", "rest"])

    return ordered.mapInArrow(chained, "conv_id long, depth int, node binary, parent binary, chars long, rest long")


def _ends(lasts: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of the conv_ids that end there, ascending, with commas between them.

    Ids are joined range by range first, so the task of a node at which very many end reads few rows.
    """
    block = F.floor(F.col("conv_id") / IDS_AT_ONCE)
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = lasts.groupBy("node", block.alias("block")).agg(joined.alias("ids")).repartition("node").sortWithinPartitions("node", "block")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        row = lambda: pa.RecordBatch.from_pydict({"node": pa.array([x for x, _ in done], pa.binary()), "ends_sha256": [x for _, x in done]})
        for batch in batches:
            done = []
            for key, ids in zip(batch["node"].to_pylist(), batch["ids"]):
                if key != node:
                    if node is not None:
                        done.append((node, sha.hexdigest()))
                    node, sha = key, hashlib.sha256()
                else:
                    sha.update(b",")
                sha.update(ids.as_buffer())
            if done:
                yield row()
        if node is not None:
            done = [(node, sha.hexdigest())]
            yield row()

    return blocks.mapInArrow(hashed, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, busy: int = BUSY) -> DataFrame:
    """One row for each different sequence of first turns that conversations have in common.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by ``turn``, null
    first, and equal ones by their contents' hash; a null role or text counts as empty, and turns without a
    conv_id are left out. ``conversations`` may name further conv_ids that have no turns.

    A node's conv_id is its smallest member, that is, conversation that begins with it. Returned are also its
    depth (0: no turn yet), parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes from here
    on), saved_tokens (characters that needn't be processed again where members share a turn, from here on) and
    ends_sha256 of the members that end here. No conversation at all gives an empty table.
    """
    paths = stored(prefixes(turns))
    named = turns.select(F.col("conv_id").cast("long"))
    named = named if conversations is None else named.union(conversations.select(F.col("conv_id").cast("long")))
    ids = named.where("conv_id is not null").distinct()
    top = ids.join(paths.where("depth = 1").select("conv_id", F.lit(1).alias("turns")), "conv_id", "left")
    top = stored(top)
    empty = F.lit(ROOT)
    start = top.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        empty.alias("node"), empty.alias("parent"), F.lit(0).alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("own_tokens"))
    found = paths.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"), F.first("chars").alias("chars"), F.sum("rest").alias("below"))
    own = ((F.col("n_convs") - 1) * F.col("chars")).alias("own_tokens")
    nodes = stored(found.select("node", "parent", "depth", "conv_id", "n_convs", own, (F.col("below") > busy).alias("busy")))

    # A node's smallest member passes through all nodes above it, so it leads to the branch the node is on.
    quiet = paths.join(nodes.where("busy").select("node"), "node", "left_anti")
    branches = quiet.groupBy("conv_id").agg(F.min_by("node", "depth").alias("branch"))
    parts = nodes.count() // NODES_AT_ONCE + 1
    zeros = [F.lit(0).cast("long").alias(c.split()[0]) for c in TOTALS.split(", ")]
    names = [c.split()[0] for c in NODE.split(", ")]
    held = nodes.where("not busy").join(branches, "conv_id").select(
        *names, *zeros, F.pmod(F.xxhash64("branch"), F.lit(parts)).alias("part"))
    schema = f"{NODE}, {TOTALS}, parent_conv_id long"
    low = stored(held.groupBy("part").applyInArrow(lambda table: summed_up(table.drop_columns(["part"])), schema))

    tops = low.where("parent_conv_id is null")
    sums = tops.groupBy("parent").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                                      F.sum("saved_tokens").alias("saved_tokens")).withColumnRenamed("parent", "node")
    upper = nodes.where("busy").select(*names).unionByName(start).join(sums, "node", "left").na.fill(0)
    high = stored(upper.groupBy().applyInArrow(summed_up, schema))  # the busy nodes
    above = high.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    low = low.where("parent_conv_id is not null").unionByName(
        tops.join(above, "parent").withColumn("parent_conv_id", F.col("_above")).drop("_above"))

    lasts = paths.where("rest = 1").select("node", "conv_id").union(top.where("turns is null").select(empty, "conv_id"))
    return low.unionByName(high).join(_ends(lasts), "node", "left").select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
