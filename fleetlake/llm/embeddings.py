"""Near-duplicate vectors by cosine: every vector against all others, tile by tile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.graph import components
from fleetlake.session import saved

#: Vectors in a tile, and rows of one that are compared with a whole tile at once.
TILE, ROWS = 8192, 512
#: Pairs whose cosine is computed in full at once.
PAIRS = 100_000
#: Rounding that a bound must allow for.
SLACK = 1e-9


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """The lists of a column as rows, filled up with zeros to ``size``."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths, values = rows.value_lengths().to_numpy(), rows.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), size))
    out[np.arange(size) < lengths[:, None]] = values
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthogonal directions (columns) of the unit vectors, the one along which they vary most first."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            unit = _unit(_matrix(batch.column(0), size))
            total += unit.T @ unit
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("vector").mapInArrow(summed, "cell int, value double").groupBy("cell").agg(F.sum("value"))
    total = np.zeros(size * size)
    for cell, value in cells.collect():
        total[cell] = value
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b`` (unit vectors) of pairs whose cosine is ``least`` or more.

    Along the principal axes, the first quarter of the products is summed for all pairs. What the
    others can add is at most the product of both vectors' remaining norms, so most pairs end there;
    the next quarter ends most others, and the rest is computed in full.
    """
    cuts = [0, -(-axes.shape[1] // 4), -(-axes.shape[1] // 2)]
    turned = a @ axes, b @ axes
    rest = [[np.sqrt((x[:, cut:] ** 2).sum(axis=1)) for cut in cuts] for x in turned]
    head = np.ascontiguousarray(turned[1][:, :cuts[1]].T)
    for row in range(0, len(a), ROWS):
        sums = turned[0][row:row + ROWS, :cuts[1]] @ head
        i, j = np.nonzero(sums + np.outer(rest[0][1][row:row + ROWS], rest[1][1]) >= least - SLACK)
        sums = sums[i, j]
        i += row
        for k in range(0, len(i), PAIRS):
            x, y = i[k:k + PAIRS], j[k:k + PAIRS]
            more = sums[k:k + PAIRS] + (turned[0][x, cuts[1]:cuts[2]] * turned[1][y, cuts[1]:cuts[2]]).sum(axis=1)
            open_ = more + rest[0][2][x] * rest[1][2][y] >= least - SLACK
            x, y = x[open_], y[open_]
            near = (a[x] * b[y]).sum(axis=1) >= least
            yield x[near], y[near]


def compare_tiles(table: pa.Table, size: int, axes: np.ndarray, least: float) -> pa.Table:
    """Links within one pair of tiles: for each linked vector, how many it has and a vector it reaches.

    The vectors reached form a tree over each connected group, so the result has a row a vector,
    however many links there are. ``n`` copies of a vector count as so many links.
    """
    table = table.sort_by("id")
    ids, copies, tile = (table[c].to_numpy() for c in ("id", "n", "tile"))
    lengths = table["vector"].combine_chunks().value_lengths().to_numpy()
    unit = _unit(_matrix(table["vector"], size))
    left = np.flatnonzero(tile == tile.min())
    right = np.flatnonzero(tile == tile.max())
    alone = table["other"][0].as_py() == table["pair"][0].as_py()
    links, root = np.zeros(len(ids)), np.arange(len(ids))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    if alone or tile.min() < tile.max():
        for x, y in close_pairs(unit[left], unit[right], axes, least):
            x, y = left[x], right[y]
            good = (lengths[x] == lengths[y]) & ((x < y) | (not alone))
            x, y = x[good], y[good]
            links += np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
            while (root[root] != root).any():
                root = root[root]
            ends = np.unique(np.stack([root[x], root[y]]), axis=1)
            for p, q in ends[:, ends[0] != ends[1]].T:
                p, q = find(p), find(q)
                root[max(p, q)] = min(p, q)
    found = np.flatnonzero(links)
    return pa.table({"id": ids[found], "links": links[found].astype(np.int64), "reached": [ids[find(i)] for i in found]},
                    pa.schema([("id", pa.int64()), ("links", pa.int64()), ("reached", pa.int64())]))


def near_duplicates(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors`` (vec_id, embedding).

    Vectors are linked if their cosine is ``least`` or more. Null, empty and zero vectors, those that
    hold null or non-finite numbers, and vectors of different length link with nothing. Equal vectors
    are compared once. component_id is the smallest vec_id reachable over links, and a vector is kept
    if that is its own. The work grows with the square of the number of different vectors; each task
    holds two tiles of TILE vectors.
    """
    number = F.col("embedding").cast("array<double>")
    good = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(number, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(good, number).alias("vector"))
    different = saved(rows.where("vector is not null and vec_id is not null").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n")))
    count, size = different.agg(F.count("*"), F.max(F.size("vector"))).first()
    tiles, size = max(1, -(-count // TILE)), size or 1
    axes = principal_axes(different, size)

    own, other = F.col("tile"), F.col("other")
    tiled = different.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).select(
        "id", "n", "vector", "tile", F.greatest(own, other).alias("other"), F.least(own, other).alias("pair"))
    found = saved(tiled.groupBy("pair", "other").applyInArrow(
        lambda table: compare_tiles(table, size, axes, least), "id long, links long, reached long"))
    groups = components(found.select("id", "reached")).withColumnRenamed("node", "id")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = different.join(links, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the ``embeddings`` table by cosine of 0.95 or more."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
