"""SentencePiece encoding by suffix-array matching, and decoding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from fleetlake.llm import pieces
from fleetlake.llm.pieces import SPACE, Vocabulary

#: Characters of different words that are indexed together.
INDEXED_AT_ONCE = 400_000


def _keys(codes: np.ndarray, starts: np.ndarray, width: int) -> list[np.ndarray]:
    """The ``width`` codes from each start as integers of four, which sort as the codes do."""
    return [sum(codes[starts + 4 * k + i].astype(np.uint64) << np.uint64(48 - 16 * i) for i in range(4))
            for k in range(width // 4)]


class PieceIndex:
    """All pieces as sorted 16-bit codes of their characters, for lookup in a suffix array."""

    def __init__(self, vocabulary: Vocabulary):
        names = list(vocabulary.ids)
        self.length = np.array([len(n) for n in names])
        self.width = (int(self.length.max()) // 4 + 1) * 4  # room behind the longest piece
        self.alphabet = np.unique(np.frombuffer("".join(names).encode("utf-32-le"), "<u4"))
        self.id = np.array([*vocabulary.ids.values(), -1])  # the last for characters without a piece
        self.apart = vocabulary.apart
        low = np.zeros((len(names), self.width), np.uint16)
        for row, name in zip(low, names):
            row[:len(name)] = self.codes(name)
        high = np.where(np.arange(self.width) < self.length[:, None], low, 0xFFFF).astype(np.uint16)
        both = np.concatenate([low, high]).ravel()
        self.bounds = _keys(both, np.arange(0, len(both), self.width), self.width)
        self.alone = np.zeros(len(self.alphabet) + 1, bool)  # characters that are pieces
        self.alone[low[self.length == 1, 0]] = True

    def stay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves these pieces side by side; -1 stands for what is never merged."""
        pairs, which = np.unique(left * len(self.length) + right, return_inverse=True)
        return (left < 0) | (right < 0) | np.fromiter(map(self.apart.__getitem__, pairs.tolist()), bool, len(pairs))[which]

    def codes(self, text: str) -> np.ndarray:
        """1, 2, ... for the characters that pieces have, 0 for others."""
        points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == points, at + 1, 0).astype(np.uint16)

    def edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence: binary searches in the sorted suffixes of ``codes``."""
        keys = _keys(np.concatenate([codes, np.zeros(self.width, np.uint16)]), np.arange(len(codes)), self.width)
        order = np.lexsort(keys[::-1])
        keys = [k[order] for k in keys]
        low, high = np.zeros(len(self.bounds[0]), np.int64), np.full(len(self.bounds[0]), len(codes))
        for _ in range(len(codes).bit_length() + 1):
            open_ = low < high
            middle = np.minimum((low + high) // 2, len(codes) - 1)
            less, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
            for key, bound in zip(keys, self.bounds):
                found = key[middle]
                less |= equal & (found < bound)
                equal &= found == bound
            low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
        first, last = low.reshape(2, -1)
        times = last - first
        piece = np.repeat(np.arange(len(times)), times)
        return order[np.arange(len(piece)) + np.repeat(first - np.cumsum(times) + times, times)], piece


def encode_words(words: list[str], index: PieceIndex, byte_ids: dict[int, int]) -> list[bytes]:
    """The ids (little-endian 32-bit) of each word, as merging its characters gives them.

    The words are joined to one text, and the pieces found in it are edges between its positions.
    They are sorted by where they end in their word and relaxed in that order, in all words at once: an
    edge leads on from a position if merging would leave its piece beside the one that led there. That
    holds for one edge to each position.
    """
    text = "".join(SPACE + word.replace(" ", SPACE) + "\0" for word in words)
    codes = index.codes(text)
    ends = np.cumsum([len(word) + 2 for word in words]) - 1
    begin = np.concatenate([[0], ends[:-1] + 1])
    depth = np.arange(len(codes) + 1) - np.repeat(np.append(begin, len(codes)), np.append(ends - begin + 1, 1))

    start, piece = index.edges(codes)
    odd = np.flatnonzero(~index.alone[codes])
    odd = odd[~np.isin(odd, ends)]
    start, end = np.concatenate([start, odd]), np.concatenate([start + index.length[piece], odd + 1])
    piece = np.concatenate([piece, np.full(len(odd), -1)])
    order = np.lexsort((start, end, depth[end]))
    start, end, piece = start[order], end[order], piece[order]

    last, back = np.full(len(codes) + 1, -1), np.zeros(len(codes) + 1, np.int64)
    level = np.flatnonzero(np.diff(depth[end], prepend=-1))
    for a, b in zip(level, [*level[1:], len(end)]):
        edge = a + np.flatnonzero(index.stay(last[start[a:b]], piece[a:b]))
        last[end[edge]], back[end[edge]] = piece[edge], edge
    token = index.id[piece]

    at, owner, path = ends.copy(), np.arange(len(words)), []
    while len(at):
        edge = back[at]
        path.append((owner, start[edge], token[edge]))
        at = start[edge]
        going = at > begin[owner]
        at, owner = at[going], owner[going]
    owner, where, found = (np.concatenate(x) for x in zip(*path))
    order = np.argsort(where)
    owner, where, found = owner[order], where[order], found[order].astype("<i4")
    cuts = np.searchsorted(owner, np.arange(len(words) + 1))
    out = [found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
    for word in np.unique(owner[found < 0]):
        own = range(cuts[word], cuts[word + 1])
        ids = [i for k in own for i in ([found[k]] if found[k] >= 0 else [byte_ids[b] for b in text[where[k]].encode()])]
        out[word] = np.array(ids, "<i4").tobytes()
    return out


_indexes: dict[bytes, PieceIndex] = {}


def encode_texts(texts: list[str | None], model: bytes) -> list[bytes]:
    """The ids of each text. Every different word is looked up once."""
    vocabulary = pieces.vocabulary(model, "ids")
    if model not in _indexes:
        _indexes.clear()
        _indexes[model] = PieceIndex(vocabulary)
    split = [pieces.words_of(text) for text in texts]
    vocabulary.forget()
    new = sorted({word for words in split for word in words}.difference(vocabulary.known))
    lot, held = [], 0
    for i, word in enumerate(new):
        lot.append(word)
        held += len(word) + 2
        if held >= INDEXED_AT_ONCE or i == len(new) - 1:
            vocabulary.known.update(zip(lot, encode_words(lot, _indexes[model], vocabulary.bytes_ids)))
            lot, held = [], 0
    return [b"".join(map(vocabulary.known.__getitem__, words)) for words in split]


def _lots(batch: pa.RecordBatch, sizes: list[int], most: int) -> Iterator[pa.RecordBatch]:
    first, held = 0, 0
    for i, size in enumerate(sizes):
        held += size
        if held >= most or i == len(sizes) - 1:
            yield batch.slice(first, i + 1 - first)
            first, held = i + 1, 0


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with the column ``ids`` in place of ``text``; null and empty texts have no ids.

    They are the ids that the model itself gives. A column that is called ids already is replaced.
    """
    docs = docs.drop("ids")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(text.as_py() or "") for text in batch["text"]]
            for lot in _lots(batch, sizes, pieces.CHARACTERS_AT_ONCE):
                ids = encode_texts(lot["text"].to_pylist(), model)
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                rest = lot.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*rest.columns, column], [*rest.schema.names, "ids"])

    kept = StructType([f for f in docs.schema if f.name != "text"])
    return docs.mapInArrow(encoded, kept.add("ids", ArrayType(IntegerType())))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for.

    Texts come back as they were, except that the sign for a space can't be told from one.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces.vocabulary(model, "ids")
        spelled = {i: piece.replace(SPACE, " ").encode() for piece, i in vocabulary.ids.items()}
        spelled |= {i: bytes([b]) for b, i in vocabulary.bytes_ids.items()}
        for batch in batches:
            sizes = [len(x) for x in batch["ids"]]
            for lot in _lots(batch, sizes, pieces.CHARACTERS_AT_ONCE // 2):
                texts = [b"".join(map(spelled.__getitem__, ids.values.to_numpy().tolist()))[1:].decode("utf-8", "replace") for ids in lot["ids"]]
                yield pa.RecordBatch.from_arrays([*lot.columns, pa.array(texts, pa.string())], [*lot.schema.names, "text"])

    return encoded.mapInArrow(decoded, StructType([*encoded.schema]).add("text", StringType()))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the ``documents`` table, decode it again, and tell whether each text came back whole."""
    text, model = F.coalesce("text", F.lit("")), pieces.read_model()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", F.crc32(text).alias("text_crc32"))
    return decode(encode(docs, model), model).select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), "text_crc32", (F.crc32("text") == F.col("text_crc32")).alias("restored"))
