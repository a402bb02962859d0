"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.graph import components
from fleetlake.session import saved

BITS = 64
#: Shingles whose bits are counted at once; bounds memory for very long texts.
HASHES_AT_ONCE = 1 << 18


def simhash(text: bytes, words_per_shingle: int) -> int:
    """The fingerprint of one UTF-8 text: bits set in over half of its shingles' XXH64 hashes."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), ">u8", n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        part = hashes[i:i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (64 bits in a long) of every document.

    Words are runs of characters other than ASCII white space, A to Z in lower case; repeated
    shingles count each time. Shorter texts are one shingle; null and wordless ones get zero.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text.as_py() or b"", words_per_shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        hashed, "doc_id long, fingerprint long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have bits i and j both set (64 x 64)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<u8").view(np.uint8)
            bits = np.unpackbits(values.reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
            both, n = both + bits.T @ bits, n + len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS + 1), pa.int32()),
                                          pa.array([*both.ravel(), float(n)])], ["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(counted, "cell int, n double").groupBy("cell").agg(F.sum("n"))
    both = np.zeros(BITS * BITS + 1)
    for cell, n in cells.collect():
        both[cell] = n
    return int(both[-1]), both[:-1].reshape(BITS, BITS)


def bit_groups(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of near equal size that hold correlated bits together.

    What is left between groups is then close to independent, so few unrelated fingerprints agree
    in a whole group.
    """
    mean = both.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    tie = np.abs(both / max(n, 1) - np.outer(mean, mean)) / np.outer(spread, spread)
    np.fill_diagonal(tie, 0)
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [max(sorted(free), key=lambda b: tie[b, sorted(free)].sum())]
        free.discard(group[0])
        while len(group) < (len(free) + len(group)) // left:
            group.append(max(sorted(free), key=lambda b: tie[b, group].sum()))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def thresholds(n: int, both: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Allocate each group the number of bits that may differ in it, at the least estimated cost.

    If fingerprints differ in at most ``distance`` bits, they differ in at most t bits of some group
    whenever the thresholds t sum to distance - groups + 1 (-1 leaves a group out). The cost counts
    rows sent to find a partner, and a tenth for each pair that must then be compared; the chance of
    agreement comes from how often each bit is set. The best sum is found by dynamic programming.
    """
    n = max(n, 1)
    mean = both.diagonal() / n
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        chance = np.array([1.0])  # of 0, 1, ... differing bits between two fingerprints
        for bit in group:
            differs = 2 * mean[bit] * (1 - mean[bit])
            chance = np.append(chance * (1 - differs), 0) + np.append(0, chance * differs)
        new: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t in range(-1, distance + 1):
                rows = n * (1 + sum(comb(len(group), k) for k in range(t + 1))) if t >= 0 else 0
                pairs = n * n / 2 * chance[:t + 1].sum()
                if total + t not in new or cost + rows + pairs / 10 < new[total + t][0]:
                    new[total + t] = cost + rows + pairs / 10, [*chosen, t]
        best = new
    return best[distance - len(groups) + 1]


def close_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``distance`` bits.

    Every fingerprint is filed under its bits of each group, looked up under all values within the
    group's threshold, and compared in full. No close pair is missed.
    """
    n, both = bit_statistics(prints)
    plans = [(*thresholds(n, both, groups, distance), groups)
             for groups in (bit_groups(n, both, parts) for parts in range(1, distance + 2))]
    _, chosen, groups = min(plans, key=lambda plan: plan[0])
    signed = lambda bits: int(np.uint64(sum(1 << b for b in bits)).astype(np.int64))
    filed = [(i, signed(g), 0) for i, (g, t) in enumerate(zip(groups, chosen)) if t >= 0]
    asked = [(i, signed(g), signed(flips)) for i, (g, t) in enumerate(zip(groups, chosen))
             for k in range(t + 1) for flips in combinations(g, k)]

    def keyed(name: str, keys: list[tuple[int, int, int]]) -> DataFrame:
        table = F.array(*(F.struct(F.lit(i).alias("part"), F.lit(mask).cast("long").alias("mask"),
                                   F.lit(flip).cast("long").alias("flip")) for i, mask, flip in keys))
        value = F.col("fingerprint").bitwiseXOR(F.col("k.flip")).bitwiseAND(F.col("k.mask"))
        return prints.select("fingerprint", F.explode(table).alias("k")).select(
            F.col("fingerprint").alias(name), F.col("k.part").alias("part"), value.alias("value"))

    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    left, right = keyed("a", asked), keyed("b", filed)
    return left.join(right, (left.part == right.part) & (left.value == right.value) & near).select("a", "b")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and component_id is
    the smallest doc_id that a document reaches over links. Equal fingerprints count once in the
    search, so groups of copies cost no more than one document. Rows without a doc_id belong to no
    component (null); an empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, words_per_shingle))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    pairs = close_pairs(distinct, distance)
    ends = [distinct.select(F.col("fingerprint").alias(c), F.col("first").alias(f"first_{c}")) for c in "ab"]
    links = pairs.join(ends[0], "a").join(ends[1], "b").select("first_a", "first_b")
    found = components(links)
    groups = distinct.join(found, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def one_of_each(docs: DataFrame, words_per_shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their component, with all their columns.

    Rows without a doc_id stay.
    """
    later = near_duplicates(docs, words_per_shingle, distance).where("doc_id <> component_id").select("doc_id")
    return docs.join(later.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the ``documents`` table by three-word SimHash within three bits."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
