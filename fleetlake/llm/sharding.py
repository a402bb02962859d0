"""Moving a corpus from its present shards to equally large ones while moving as little as possible."""

from __future__ import annotations

import uuid
from collections import deque
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import saved, shared_folder

#: Documents of over 1 / LARGE of a shard are placed one by one; there are at most LARGE times as many as shards.
LARGE = 100
#: Each old shard is cut into 2 ** BLOCK_BITS blocks by a hash of doc_id.
BLOCK_BITS = 12


def fewest_moves(old: list[int], room: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old to each new shard, as a minimum-cost flow.

    Bytes that stay in the shard of the same number cost nothing, all others one each. The total of
    ``room`` must be that of ``old``. Flow is added along cheapest paths until all bytes have a place.
    """
    start, end, first_new = len(old) + len(room), len(old) + len(room) + 1, len(old)
    left: dict[int, dict[int, int]] = {v: {} for v in range(end + 1)}
    cost: dict[tuple[int, int], int] = {}

    def edge(a: int, b: int, capacity: int, price: int = 0) -> None:
        left[a][b], left[b][a] = capacity, 0
        cost[a, b], cost[b, a] = price, -price

    for i, size in enumerate(old):
        edge(start, i, size)
        for j in range(len(room)):
            edge(i, first_new + j, size, int(i != j))
    for j, size in enumerate(room):
        edge(first_new + j, end, size)
    while True:
        far, before, queue = {start: 0}, {}, deque([start])
        while queue:
            a = queue.popleft()
            for b, capacity in left[a].items():
                if capacity and far[a] + cost[a, b] < far.get(b, 1 << 60):
                    far[b], before[b] = far[a] + cost[a, b], a
                    queue.append(b)
        if end not in before:
            return {(i, j): n for i in range(len(old)) for j in range(len(room)) if (n := left[first_new + j][i])}
        path, b = [], end
        while b != start:
            path.append((before[b], b))
            b = before[b]
        flow = min(left[a][b] for a, b in path)
        for a, b in path:
            left[a][b] -= flow
            left[b][a] += flow


def size(text: str = "text") -> Column:
    """Bytes that a document counts for: its text in UTF-8, and 16 for the rest."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def place(docs: DataFrame, by: str, shards: int) -> tuple[DataFrame, list[int]]:
    """Add the new ``shard`` of every row, and tell which shards gain or lose any.

    The values of column ``by`` name the old shards; in sorted order (null first), they have the
    numbers 0, 1, ... New shards get equal shares of all bytes. What moves between two shards is
    whole blocks of doc_id hashes and a part of one, so a row's place follows from its old shard and
    doc_id alone, and no table of rows is needed to find it. Shards differ by about one part in
    LARGE. Rows that share a doc_id and old shard stay together. An empty table stays empty.
    """
    line = F.xxhash64("doc_id")
    facts = saved(docs.select("doc_id", F.col(by).cast("string").alias("old"), size().alias("size"), line.alias("line")))
    total = facts.agg(F.sum("size")).first()[0] or 0
    room = [total // shards + (i < total % shards) for i in range(shards)]
    blocks = facts.where(F.col("size") <= total // (LARGE * shards)).groupBy(
        "old", F.shiftright("line", 64 - BLOCK_BITS).alias("block")).agg(F.sum("size").alias("size")).collect()
    names = sorted((r[0] for r in facts.select("old").distinct().collect()), key=lambda name: (name is not None, name))
    number = {name: i for i, name in enumerate(names)}

    homes = []
    large = facts.where(F.col("size") > total // (LARGE * shards)).select("doc_id", "old", "size").collect()
    moved = set()
    for row in sorted(large, key=lambda r: (-r["size"], r["doc_id"] or 0)):
        home = number[row["old"]]
        shard = home if home < shards and room[home] >= row["size"] else max(range(shards), key=lambda j: (room[j], -j))
        room[shard] -= row["size"]
        homes.append((row["doc_id"], row["old"], shard))
        moved |= {home, shard} if home != shard else set()

    sizes = [{} for _ in names]
    for row in blocks:
        sizes[number[row["old"]]][row["block"]] = row["size"]
    short = -sum(min(r, 0) for r in room)  # large documents may overfill a shard; others then get less
    room = [max(r, 0) for r in room]
    while short:
        fullest = max(range(shards), key=room.__getitem__)
        take = min(short, max(1, room[fullest] // 2))
        room[fullest] -= take
        short -= take
    cuts, width = [], 1 << 64 - BLOCK_BITS
    moves = fewest_moves([sum(s.values()) for s in sizes], room)
    for i, own in enumerate(sizes):
        order = sorted(own)
        ends = list(accumulate(own[b] for b in order))
        at, k, parts = 0, 0, []
        for j in range(shards):
            if sent := moves.get((i, j)):
                moved |= {i, j} if i != j else set()
                at += sent
                while ends[k] < at:
                    k += 1
                share = 1 - (ends[k] - at) / own[order[k]]
                parts.append((min(order[k] * width + int(share * (width - 1)), (1 << 63) - 1), j))
        parts = [*parts[:-1], ((1 << 63) - 1, parts[-1][1])] if parts else []
        cuts.append((names[i], parts))

    spark = docs.sparkSession
    cuts = spark.createDataFrame(cuts, "_old string, _cuts array<struct<upto: long, shard: int>>")
    homes = spark.createDataFrame(homes, "_doc long, _from string, _home int").distinct()
    # One row for each old shard, and at most LARGE for each new one.
    placed = docs.join(F.broadcast(cuts), docs[by].cast("string").eqNullSafe(F.col("_old"))).join(
        F.broadcast(homes.dropDuplicates(["_doc", "_from"])), docs["doc_id"].eqNullSafe(F.col("_doc"))
        & docs[by].cast("string").eqNullSafe(F.col("_from")), "left")
    block = F.element_at(F.filter("_cuts", lambda c: line <= c["upto"]), 1)["shard"]
    return placed.select(*(docs[c] for c in docs.columns if c != "shard"), F.coalesce("_home", block, F.lit(0)).alias("shard")), sorted(moved)


def rewrite(placed: DataFrame, changed: list[int], folder: str) -> DataFrame:
    """Write the files of ``changed`` shards anew under ``folder`` and return all rows.

    ``folder`` must not exist. Each shard is spread over several files by doc_id. Rows of other
    shards are read where they are.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    (placed.where(F.col("shard").isin(changed)).repartition("shard", block)
     .write.partitionBy("shard").parquet(folder))
    new = placed.sparkSession.read.schema(placed.schema).parquet(folder)
    return new.unionByName(placed.where(~F.col("shard").isin(changed)))


def slots(rows: DataFrame) -> DataFrame:
    """Number the rows of every ``shard`` from 0 without gaps, in blocks that are counted first."""
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("doc_id"), F.lit(1 << BLOCK_BITS)))
    before = rows.groupBy("shard", "_block").agg(F.count("*").alias("n")).select(
        "shard", "_block", F.expr("sum(n) over (partition by shard order by _block) - n").alias("_before"))
    place = F.expr("row_number() over (partition by shard, _block order by doc_id, text_crc32)")
    return rows.withColumn("_at", place).join(before, ["shard", "_block"]).withColumn(
        "slot", F.col("_before") + F.col("_at") - 1).drop("_block", "_before", "_at")


def rebalance_documents(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """Move the ``documents`` table from one shard a source to shards of equal bytes.

    Returns where each document lies in the new files, with a checksum of the text found there.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    placed, changed = place(docs, "source", shards)
    files = rewrite(placed, changed, f"{shared_folder(spark)}/shards-{uuid.uuid4().hex}")
    found = saved(files.select("doc_id", size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard"))
    return slots(found).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                               F.lit(None).cast("int").alias("grown_shard"))
