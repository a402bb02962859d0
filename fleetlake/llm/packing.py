"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.words import spaced_parts
from fleetlake.session import saved

#: How byte-level BPE vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words of up to SHORT characters whose ids a Python worker remembers before it starts afresh.
SHORT, REMEMBERED_WORDS = 12, 1_000_000
#: Pieces that are packed together in one task.
PIECES_PER_GROUP = 20_000


class _WordIds(dict):
    """Little-endian 32-bit ids of a word with a space before it."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encode(" " + word)).tobytes()
        if len(word) <= SHORT:
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str):
    """The merges of a byte-level BPE ``tokenizer.json``, and the ids of words met so far."""
    import tiktoken

    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    vocabulary, special = json.loads(tokenizer_json), set()
    special = {t["content"] for t in vocabulary.get("added_tokens", ())}
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items()
             if token not in special}
    encode = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                               special_tokens={}).encode_ordinary
    return encode, _WordIds(encode)


def encode_text(text: str, tokenizer_json: str) -> bytes:
    """The ids of a whole text as little-endian 32-bit integers, as the tokenizer itself gives them."""
    encode, words = _encoder(tokenizer_json)
    first, *rest = spaced_parts(text)
    return array("I", encode(first)).tobytes() + b"".join(map(words.__getitem__, rest))


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize every document and cut those longer than ``capacity``.

    Returns doc_id, piece (from 0), start, length and ids (little-endian 32-bit integers). Each
    document ends with ``end_id``; a null text counts as empty, so it is one piece of one token.
    Of a long document, the first piece takes what full pieces leave over. Other columns of
    ``docs`` are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, full = array("I", [end_id]).tobytes(), 4 * capacity
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            words = _encoder(tokenizer_json)[1]
            if len(words) > REMEMBERED_WORDS:
                words.clear()
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode_text(text.as_py() or "", tokenizer_json) + end
                cuts = [0, *range(len(ids) % full or full, len(ids) + 1, full)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    for column, value in zip(out, (doc_id, piece, a // 4, (b - a) // 4, ids[a:b])):
                        column.append(value)
                if len(out[0]) >= 5000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names)
                    out = [[], [], [], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names)

    names = ["doc_id", "piece", "start", "length", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack ``lengths`` (1 to ``capacity``) into bins; returns the positions in each bin.

    Every bin is filled with the longest pieces that fit. Then its smallest piece gives way to the
    two unpacked ones that fill the widened gap best, if they fill it better than the piece did.
    The lengths still unpacked are bits of one integer, so both searches are a few operations on it.
    """
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for position in range(len(lengths) - 1, -1, -1):
        waiting[lengths[position]].append(position)
    up = down = 0  # bit n, and bit capacity - n, of every length n still unpacked
    for n in range(1, capacity + 1):
        if waiting[n]:
            up, down = up | 1 << n, down | 1 << capacity - n

    def take(n: int) -> int:
        nonlocal up, down
        position = waiting[n].pop()
        if not waiting[n]:
            up, down = up ^ 1 << n, down ^ 1 << capacity - n
        return position

    def pair(room: int, least: int) -> tuple[int, int] | None:
        for total in range(room, least, -1):
            fits = up & down >> capacity - total
            if total % 2 == 0 and fits >> total // 2 & 1 and len(waiting[total // 2]) < 2:
                fits ^= 1 << total // 2
            if fits:
                longer = fits.bit_length() - 1
                return longer, total - longer
        return None

    bins = []
    while up:
        gap, held = capacity, []
        while (n := (up & (2 << gap) - 1).bit_length() - 1) > 0:
            held.append(take(n))
            gap -= n
        if gap and len(held) > 1 and up:
            smallest = lengths[held[-1]]
            if two := pair(gap + smallest, smallest):
                back, new = held.pop(), [take(n) for n in two]
                held += new
                waiting[smallest].append(back)
                up, down = up | 1 << smallest, down | 1 << capacity - smallest
        bins.append(held)
    return bins


def pack(pieces: DataFrame, capacity: int = 2048, per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which have doc_id, piece and length.

    Pieces are dealt at random into groups of about ``per_group``, and each group is packed by
    itself. That bounds a task's memory whatever the table's size, and costs at most one partly
    filled sequence a group. All columns of ``pieces`` stay; repeated rows are packed as often as
    they occur; columns called sequence_id or offset are replaced. Lengths must lie between 1 and ``capacity``. An empty table gives an empty result.
    """
    pieces = saved(pieces.drop("sequence_id", "offset"))
    groups = max(1, -(-pieces.count() // per_group))

    def placed(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths, group = table["length"].to_pylist(), table["_group"][0].as_py()
        sequence, offset = [0] * len(lengths), [0] * len(lengths)
        for number, held in enumerate(best_two_fit(lengths, capacity)):
            at = 0
            for position in held:
                sequence[position], offset[position] = (group << 32) + number, at
                at += lengths[position]
        return (table.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence, pa.int64()))
                .append_column("offset", pa.array(offset, pa.int64())))

    # Rows are dealt by their place in the saved table, so equal or missing doc_ids don't meet in one group.
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return pieces.withColumn("_group", group).groupBy("_group").applyInArrow(
        placed, f"{kept}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 2048 tokens: one row a piece, with a checksum of its ids.

    ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR) is read by the driver alone.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        pieces = token_pieces(docs, file.read())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the ``documents`` table into training sequences."""
    return packed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
