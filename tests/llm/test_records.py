"""Record files: their checksums, order and round trip, and what reading a damaged one does."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.errors import PythonException

from fleetlake.llm import records

SCHEMA = "doc_id long, text string, ids int, part string, start string"


def _checksum(content):
    """The unmasked CRC-32C of some bytes."""
    mask = (int(records.masked_checksums(np.frombuffer(content, "<u2"), np.array([len(content) // 2]))[0]) - records.MASK) % 2 ** 32
    return (mask << 15 | mask >> 17) % 2 ** 32


def test_checksums_are_those_of_the_standard():
    assert _checksum(bytes(32)) == 0x8A9136AA
    assert _checksum(b"\xff" * 32) == 0x62A8AB43
    assert _checksum(bytes(range(32))) == 0x46DD794E


def test_documents_come_back_in_order(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up texts: special tokens, white space of all kinds, decomposed letters, a very long one.
    texts = ["Hello World", None, "", "  two\n\nlines\t'sdon't ", "<|endoftext|>a<|startoftext|>", "été  x\x85y\x1fz",
             "word " * 50_000, "Hello World", "🙂 1234 ΣΑΣ"]
    rows = [(7 - i, text, 1, "x", "y") for i, text in enumerate(texts)]
    got = sorted(map(tuple, records.written_documents(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()))
    want, at = [], 0
    for doc_id, text, *_ in sorted(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert got == want


def test_rows_that_share_or_lack_an_id_are_all_kept(spark):
    rows = [(None, "a b"), (1, "a"), (1, "a"), (1, None), (None, "a b")]
    got = records.written_documents(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, 1, 1, 1]
    assert [r.start for r in got] == list(np.cumsum([0] + [r.n_tokens for r in got[:-1]]))
    assert records.written_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("width", [2, 4])
def test_shuffled_reads_and_damage(spark, scratch_dir, width):
    rows = [(i, np.arange(i + 1, dtype="<u4").tobytes()) for i in range(300)]
    records.write_records(spark.createDataFrame(rows, "doc_id long, ids binary").repartition(2), scratch_dir, width)
    index = records.read_index(spark, scratch_dir)
    shuffled = records.read_records(index.orderBy(F.rand(1)), scratch_dir, width).collect()
    assert [r.doc_id for r in shuffled] != list(range(300))
    assert sorted((r.doc_id, bytes(r.ids)) for r in shuffled) == rows
    name = index.first().file
    with open(f"{scratch_dir}/data/{name}", "r+b") as file:
        file.seek(12)
        file.write(b"\xff")
    with pytest.raises(PythonException, match="damaged record"):
        records.read_records(index, scratch_dir, width).collect()
