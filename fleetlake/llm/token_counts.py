"""Counting the tokens of texts without building them."""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import pieces
from fleetlake.llm.pieces import SPACE, Vocabulary


def count_words(words: list[str], vocabulary: Vocabulary) -> dict[str, int]:
    """The number of tokens that the model cuts each word into.

    The words form a trie that is walked depth first, so only the path to the present word is held.
    Every node gets the last piece of the letters up to it, and how many tokens they take, from the
    nodes above it: once, however many words begin with them. The counts at words' ends are kept.
    """
    place, apart = {piece: i for i, piece in enumerate(vocabulary.ids)}, vocabulary.apart
    longest, size = max(map(len, place)), len(place)
    counts: dict[str, int] = {}
    path, last, tokens = "", [-1], [0]
    for word in sorted(words):
        letters = SPACE + word.replace(" ", SPACE)
        shared = len(commonprefix((path, letters)))
        del last[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(letters) + 1):
            for start in range(max(0, end - longest), end):
                piece = place.get(letters[start:end])
                if piece is not None and (last[start] < 0 or apart[last[start] * size + piece]):
                    last.append(piece)
                    tokens.append(tokens[start] + 1)
                    break
            else:
                last.append(-1)
                tokens.append(tokens[end - 1] + len(letters[end - 1].encode()))
        path, counts[word] = letters, tokens[-1]
    return counts


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and n_tokens of every document; null and empty texts have none.

    Each different word is counted once in a batch, and short ones once in a worker's life.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces.vocabulary(model, "counts")
        for batch in batches:
            totals, lot, held = [], [], 0
            for i, text in enumerate(batch.column(1)):
                lot.append(pieces.words_of(text.as_py()))
                held += len(text.as_py() or "")
                if held >= pieces.CHARACTERS_AT_ONCE or i == batch.num_rows - 1:
                    vocabulary.forget()
                    new = {word for words in lot for word in words}.difference(vocabulary.known)
                    vocabulary.known |= count_words(list(new), vocabulary)
                    totals += [sum(map(vocabulary.known.__getitem__, words)) for words in lot]
                    lot, held = [], 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        counted, "doc_id long, n_tokens long")


def count_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens of the ``documents`` table."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), pieces.read_model())
