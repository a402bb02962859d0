"""Token ids in binary record files, with an index that finds every record again.

The files are in the widely read TFRecord format. Each record is framed by its length in bytes (64 bits),
a masked CRC-32C of that length, the ids (16 or 32 bits each, little-endian) and a masked CRC-32C of them.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import shared_folder

#: CRC-32C's polynomial, bits reversed, and what masking adds to a rotated checksum.
POLYNOMIAL, MASK = 0x82F63B78, 0xA282EAD8
#: 16-bit units that frame the ids of a record: six before and two after them.
BEFORE, AROUND = 6, 8
#: Characters tokenized, and bytes read, at once; words whose ids a Python worker remembers.
CHARACTERS_AT_ONCE, BYTES_AT_ONCE, REMEMBERED = 2_000_000, 16 << 20, 500_000
INDEX = "doc_id long, part int, file string, offset long, start long, n_tokens long"


@lru_cache(maxsize=None)
def _tables(level: int) -> np.ndarray:
    """For each byte of a checksum register, what it becomes after ``2 << level`` more zero bytes."""
    if level:
        return _advance(_tables(level - 1), level - 1)
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = step >> 1 ^ (step & 1) * np.uint32(POLYNOMIAL)
    out = np.arange(256, dtype=np.uint32) << np.uint32([[0], [8], [16], [24]])
    for _ in range(2):
        out = step[out & 255] ^ out >> 8
    return out


def _advance(registers: np.ndarray, level: int) -> np.ndarray:
    a, b, c, d = _tables(level)
    return a[registers & 255] ^ b[registers >> 8 & 255] ^ c[registers >> 16 & 255] ^ d[registers >> 24]


def masked_checksums(units: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The masked CRC-32C of each record, given all records' 16-bit units and how many each has (1 or more).

    Checksums are linear, so neighbouring units are merged in pairs, in all records at once, until
    each record has one left. A zero before a record of odd length changes nothing.
    """
    begun = np.full(len(counts), 0xFFFFFFFF, np.uint32)  # what the register's first value turns into
    for level in range(int(counts.max(initial=0)).bit_length()):
        longer = counts >> level & 1 == 1
        begun[longer] = _advance(begun[longer], level)
    units, level = units.astype(np.uint32), 0
    while counts.max(initial=0) > 1:
        units = np.insert(units, (np.cumsum(counts) - counts)[counts % 2 == 1], 0)
        units = _advance(units[::2], level) ^ units[1::2]
        counts, level = (counts + 1) // 2, level + 1
    sums = ~(_advance(units, 0) ^ begun)
    return (sums >> 15 | sums << 17) + np.uint32(MASK)


def _inside(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each record begins in a file of units, and which units are ids."""
    starts = np.cumsum(counts + AROUND) - counts - AROUND
    inner = np.ones(int((counts + AROUND).sum()), bool)
    for i in range(BEFORE):
        inner[starts + i] = False
    for i in range(BEFORE, AROUND):
        inner[starts + counts + i] = False
    return starts, inner


def framed(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Records as they stand in a file, as 16-bit units; ``counts`` says how many units of ids each has (1 or more)."""
    starts, inner = _inside(counts)
    out = np.empty(len(inner), "<u2")
    lengths = (2 * counts).astype("<u8").view("<u2")
    front = masked_checksums(lengths, np.full(len(counts), 4)).astype("<u4").view("<u2").reshape(-1, 2)
    for i, units in enumerate([*lengths.reshape(-1, 4).T, *front.T]):
        out[starts + i] = units
    for i, units in enumerate(masked_checksums(ids, counts).astype("<u4").view("<u2").reshape(-1, 2).T):
        out[starts + BEFORE + counts + i] = units
    out[inner] = ids
    return out


def write_records(sequences: DataFrame, folder: str, width: int = 4) -> None:
    """Write each row's ``ids`` (little-endian 32-bit integers, one or more) as a record, in the order of rows.

    In the files, an id takes ``width`` bytes: 4, or 2 if all are below 65,536.

    Every partition becomes a file of ``folder``/data. The index, ``folder``/index, is a Parquet table
    with each record's doc_id, part (the partition's number), file, offset in bytes, start (ids before it
    in its file) and n_tokens. It names only files of tasks that succeeded, so repeated tasks do no harm.
    """
    filesystem, path = FileSystem.from_uri(f"{folder}/data")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name, offset, start = f"{part:06d}-{uuid.uuid4().hex}.tfrecord", 0, 0
        filesystem.create_dir(path, recursive=True)
        with filesystem.open_output_stream(f"{path}/{name}") as file:
            for batch in batches:
                if not batch.num_rows:
                    continue
                column = batch.column(1)
                counts = np.array([len(x.as_buffer()) // 4 for x in column])
                ids = np.frombuffer(b"".join(x.as_buffer() for x in column), "<u4")
                if width == 2 and ids.max() > 0xFFFF:
                    raise ValueError("an id of 65,536 or more needs 4 bytes")
                file.write(framed(ids.astype(f"<u{width}").view("<u2"), counts * width // 2).tobytes())
                ends, sizes = start + np.cumsum(counts), width * counts + 2 * AROUND
                offsets = offset + np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([part] * len(counts), pa.int32()), pa.array([name] * len(counts)),
                     pa.array(offsets), pa.array(ends - counts), pa.array(counts)], names)
                start, offset = int(ends[-1]), int(offsets[-1] + sizes[-1])

    names = [column.split()[0] for column in INDEX.split(", ")]
    sequences.select(F.col("doc_id").cast("long"), "ids").mapInArrow(written, INDEX).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of a folder of records. Sort it by ``rand(seed)`` to read the records shuffled."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, width: int = 4) -> DataFrame:
    """The rows of ``index`` (all or some, in any order) with the ``ids`` that the files hold for them.

    ``ids`` are little-endian 32-bit integers; in the files each takes ``width`` bytes. Records that follow each other are read at once. One that fails a checksum is an error.
    """
    filesystem, path = FileSystem.from_uri(f"{folder}/data")

    def runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Rows whose records lie side by side in one file, up to a size."""
        files, offsets, ends = batch["file"].to_pylist(), batch["offset"].to_pylist(), batch["n_tokens"].to_pylist()
        ends = [offset + width * n + 2 * AROUND for offset, n in zip(offsets, ends)]
        first = 0
        for i in range(1, len(files) + 1):
            if i == len(files) or files[i] != files[first] or offsets[i] != ends[i - 1] or ends[i] - offsets[first] > BYTES_AT_ONCE:
                yield batch.slice(first, i - first)
                first = i

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            for run in runs(batch):
                if run["file"][0].as_py() != name:
                    name = run["file"][0].as_py()
                    file = filesystem.open_input_file(f"{path}/{name}")
                counts = run["n_tokens"].to_numpy()
                units = counts * width // 2
                read = np.frombuffer(file.read_at(2 * int((units + AROUND).sum()), run["offset"][0].as_py()), "<u2")
                ids = read[_inside(units)[1]]
                if not np.array_equal(read, framed(ids, units)):
                    raise OSError(f"damaged record in {path}/{name}, after byte {run['offset'][0]}")
                ids = ids.view(f"<u{width}").astype("<u4")
                ends = np.cumsum([0, *(4 * counts)]).astype(np.int64)
                column = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([*run.columns, column.cast(pa.binary())], [*run.schema.names, "ids"])

    return index.mapInArrow(found, f"{INDEX}, ids binary")


class WordIds(dict):
    """Ids of words (little-endian 32-bit integers), as a ``tokenizer.json`` with marked word ends gives them.

    tiktoken merges pairs several times faster than the tokenizer itself. It knows no marks, so each part
    of a word ends with a line break, which words don't hold, and so do the tokens that end a word.
    """

    def __init__(self, tokenizer_json: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer, rules = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
        self.parts = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        mark, self.special = rules["model"]["end_of_word_suffix"], [t["content"] for t in rules["added_tokens"]]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        spelled = lambda token: bytes(letters[c] for c in token.removesuffix(mark)) + b"\n" * token.endswith(mark)
        ranks = {spelled(token): i for token, i in rules["model"]["vocab"].items() if token not in self.special}
        self.gap = ranks[b" "]
        self.merged = tiktoken.Encoding("words", pat_str=r"[^\n ]+\n| ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def learn(self, words: set[str]) -> None:
        """Find the ids of all these words at once; those with control characters or special tokens go to the tokenizer."""
        usual = [w for w in words if w and w.isprintable() and not any(t in w for t in self.special)]
        text = self.parts.sub(r"\g<0>\n", self.tokenizer.normalizer.normalize_str(" ".join(usual)))
        ids = np.array(self.merged(text + " "), "<u4")
        ends = 4 * np.flatnonzero(ids == self.gap)
        found, starts = ids.tobytes(), [0, *(ends[:-1] + 4).tolist()]
        self.update((w, found[a:b]) for w, a, b in zip(usual, starts, ends.tolist()))
        for word in words.difference(usual):
            self[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()


_workers: dict[str, WordIds] = {}


def token_ids(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """doc_id and the ``ids`` of each whole text, as its ``tokenizer.json`` gives them, then ``end_id``.

    The tokenizer must drop white space and mark word ends, so that words can be encoded by themselves,
    each once. A null text counts as empty. The order of rows stays.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _workers.get(tokenizer_json) or _workers.setdefault(tokenizer_json, WordIds(tokenizer_json))
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            first, held, lot = 0, 0, []
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                lot.append(text.replace("\n", " ").split(" "))
                held += len(text)
                if held < CHARACTERS_AT_ONCE and i < batch.num_rows - 1:
                    continue
                if len(known) > REMEMBERED:
                    known.clear()
                known.learn({word for words in lot for word in words}.difference(known))
                ids = [b"".join(map(known.__getitem__, words)) + end for words in lot]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(lot)), pa.array(ids, pa.binary())], ["doc_id", "ids"])
                first, held, lot = i + 1, 0, []

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encoded, "doc_id long, ids binary")


def in_order(docs: DataFrame) -> DataFrame:
    """doc_id and text by ascending doc_id over all partitions; null first, equal ones by their texts' hash."""
    keys = "doc_id", F.xxhash64("text")
    return docs.select("doc_id", "text").repartitionByRange(*keys).sortWithinPartitions(*keys)


def written_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write documents' ids to record files by ascending doc_id, read them back, and say where each lies.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the end id, 2) and a checksum of
    its ids, one row for each row of ``docs``. Other columns are ignored. The files are in the session's
    shared folder; ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR) is read by the driver alone.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    spark = docs.sparkSession
    folder = f"{shared_folder(spark)}/records-{uuid.uuid4().hex}"
    write_records(token_ids(in_order(docs), tokenizer, 2), folder, width=2)
    index = read_index(spark, folder)
    # One row a file.
    before = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.expr("coalesce(sum(n) over (order by part rows between unbounded preceding and 1 preceding), 0)").alias("before"))
    return read_records(index, folder, width=2).select(
        "doc_id", "part", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")).join(
        before, "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def write_document_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ``documents`` table's token ids to record files."""
    return written_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
