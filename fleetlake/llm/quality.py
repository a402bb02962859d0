"""Rejecting low-quality documents by their perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney trigram model over characters. Its counts are sharded by
n-gram and joined with the n-grams of the documents, so neither side has to fit into one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.columns import set_aside
from fleetlake.session import saved, stored

#: Unicode's code points, and the bits that one takes.
CODES = 0x110000
BITS = 21
#: The code of a space before a word that repeats the last one (DEL, which texts don't hold).
REPEAT = 127
#: Characters handled at once; bounds memory for very long texts.
AT_ONCE = 1 << 20
#: Characters from which a lot of documents is full.
LOT = 1 << 22
#: Characters that count as certain in every text, so that a few odd words don't condemn a short one.
CERTAIN = 10
#: Random weights; the sum over a word tells it from its neighbour. White space and controls have none.
WEIGHTS = np.random.default_rng(0).integers(1, 1 << 40, CODES) * (np.arange(CODES) > 32)


def trigram_codes(text: str) -> Iterator[np.ndarray]:
    """Each character with the two before it (line breaks before the first), as one number of 3 * BITS bits.

    A character model can't see that a text says one word over and over, so the space before a
    repeated word has a code of its own.
    """
    tail = np.full(2, 10, np.int64)
    for i in range(0, len(text), AT_ONCE):
        codes = np.concatenate([tail, np.frombuffer(text[i:i + AT_ONCE].encode("utf-32-le", "replace"), "<i4")])
        gaps = np.flatnonzero(codes <= 32)
        words = np.add.reduceat(WEIGHTS[codes], gaps) if len(gaps) else gaps
        codes[gaps[1:][(words[1:] == words[:-1]) & (words[1:] > 0)]] = REPEAT
        yield codes[:-2] << 2 * BITS | codes[1:-1] << BITS | codes[2:]
        tail = codes[-2:]


def _packed(numbers: np.ndarray) -> bytes:
    """Mostly small numbers, compressed; their high bytes stand together and take next to no room."""
    return zlib.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def count_by_lot(docs: DataFrame) -> DataFrame:
    """Count the trigrams of each document (doc_id, lang, version, text), many documents to a row.

    A lot holds its documents' columns and numbers of characters as arrays, its different trigrams once
    (``codes``), and for each document how many of them it has (``parts``), which (``steps`` from one
    to the next) and how often (``times``). That takes less room than the texts.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, codes, times = [], [], []

        def lot() -> pa.RecordBatch:
            seen, places = np.unique(np.concatenate(codes), return_inverse=True)
            ids, langs, versions, chars, parts = map(list, zip(*rows))
            columns = {"ids": pa.array([ids], pa.list_(id_type)), "langs": [langs], "versions": [versions], "chars": [chars],
                       "parts": [parts], "codes": pa.array([seen], pa.list_(pa.int64())),
                       "steps": [_packed(np.diff(places, prepend=0))], "times": [_packed(np.concatenate(times))]}
            return pa.RecordBatch.from_pydict(columns, pa.schema([
                ("ids", pa.list_(id_type)), ("langs", pa.list_(pa.string())), ("versions", pa.list_(pa.int64())),
                ("chars", pa.list_(pa.int64())), ("parts", pa.list_(pa.int64())), ("codes", pa.list_(pa.int64())),
                ("steps", pa.binary()), ("times", pa.binary())]))

        held = 0
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, lang, version, text in zip(*(c.to_pylist() for c in batch.columns)):
                counts = [np.unique(found, return_counts=True) for found in trigram_codes(text or "")] or [(np.zeros(0, np.int64),) * 2]
                codes += [c for c, _ in counts]
                times += [n for _, n in counts]
                rows.append((doc_id, lang, version, len(text or ""), sum(len(c) for c, _ in counts)))
                held += len(text or "") + 100
                if held > LOT:
                    yield lot()
                    rows, codes, times, held = [], [], [], 0
        if rows:
            yield lot()

    return docs.select("doc_id", "lang", "version", F.col("text").cast("string")).mapInArrow(
        lots, f"ids array<{kind}>, langs array<string>, versions array<long>, chars array<long>, parts array<long>, "
              "codes array<long>, steps binary, times binary").withColumn("lot", F.monotonically_increasing_id())


def _counts(lot: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The document, the place among the lot's trigrams, and the number of each count in a lot."""
    parts = lot["parts"].values.to_numpy()
    return np.repeat(np.arange(len(parts)), parts), np.cumsum(_unpacked(lot["steps"].as_py())), _unpacked(lot["times"].as_py())


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def trigram_counts(lots: DataFrame, trusted: DataFrame) -> DataFrame:
    """Count every trigram in the documents whose doc_id is in ``trusted``: gram and n."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lot in _each(batches):
            docs, places, times = _counts(lot)
            counts = np.isin(docs, lot["known"].values.to_numpy())
            codes = lot["codes"].values.to_numpy()
            totals = np.bincount(places[counts], times[counts], len(codes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(codes[totals > 0]), pa.array(totals[totals > 0])], ["gram", "n"])

    known = stored(lots.select("lot", F.posexplode("ids").alias("at", "doc_id")).join(trusted, "doc_id").groupBy("lot").agg(
        F.collect_list("at").alias("known")))
    return lots.select("lot", "parts", "codes", "steps", "times").join(known, "lot").mapInArrow(
        counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounted(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join an order's counts (gram, n) with the totals of their contexts, which are all but the last character.

    Returns the discounted share of each n-gram, and the weight that each context leaves to the lower
    order. Discounts depend on whether n is 1, 2 or more (modified Kneser-Ney).
    """
    n1, n2, n3, n4 = counts.agg(*(F.count(F.when(F.col("n") == k, 1)) for k in range(1, 5))).first()
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    ratio = lambda a, b: a / b if b else 0.0
    discounts = [min(max(k - (k + 1) * y * ratio(b, a), 0.1), k) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    less = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
    counts = counts.withColumn("context", F.shiftright("gram", BITS))
    totals = counts.groupBy("context").agg(F.sum("n").alias("total"), (F.sum(less) / F.sum("n")).alias("left"))
    return counts.join(totals, "context").select("gram", ((F.col("n") - less) / F.col("total")).alias("share")), totals.select("context", "left")


def chances(asked: DataFrame, trigrams: DataFrame) -> DataFrame:
    """The ``chance`` of the last character of each trigram in ``asked`` (code) after the two before it.

    ``trigrams`` has the counts of trusted text (gram, n). Without any, all characters are equally likely.
    """
    last = lambda column, order: F.col(column).bitwiseAND(F.lit((1 << order * BITS) - 1))
    bigrams = saved(trigrams.groupBy(last("gram", 2).alias("gram")).agg(F.count("*").alias("n")))
    characters = saved(bigrams.groupBy(last("gram", 1).alias("gram")).agg(F.count("*").alias("n")))
    found = asked.select("code", F.lit(1 / CODES).alias("chance"))
    for order, counts in enumerate((characters, bigrams, trigrams), 1):
        shares, rests = _discounted(counts)
        # Single characters have one context, the empty one.
        rests = F.broadcast(rests) if order == 1 else rests
        found = found.withColumn("gram", last("code", order)).withColumn("context", F.shiftright("gram", BITS)).join(
            shares, "gram", "left").join(rests, "context", "left").select(
            "code", (F.coalesce("share", F.lit(0.0)) + F.coalesce("left", F.lit(1.0)) * F.col("chance")).alias("chance"))
    return found


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """doc_id, lang, version and perplexity per character of all ``docs``; null for null and empty texts.

    The model learns from documents whose doc_id is in ``trusted``. Each lot of documents gets the
    chances of its own trigrams from a join with the model's counts.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lot in _each(batches):
            docs, places, times = _counts(lot)
            logs = np.zeros(len(lot["codes"].values))
            logs[lot["at"].values.to_numpy()] = np.log(lot["chance"].values.to_numpy())
            chars = lot["chars"].values.to_numpy()
            found = np.exp(-np.bincount(docs, times * logs[places], len(chars)) / (chars + CERTAIN))
            yield pa.RecordBatch.from_arrays([lot["ids"].values, lot["langs"].values, lot["versions"].values,
                                              pa.array(found, mask=chars == 0)], ["doc_id", "lang", "version", "perplexity"])

    lots = stored(count_by_lot(docs))
    trigrams = saved(trigram_counts(lots, trusted))
    asked = lots.select("lot", F.posexplode("codes").alias("at", "code"))
    answers = asked.join(stored(chances(asked.select("code").distinct(), trigrams)), "code").groupBy("lot").agg(
        F.collect_list(F.struct("at", "chance")).alias("answers")).select("lot", "answers.at", "answers.chance")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return lots.join(answers, "lot", "left").withColumn("at", F.coalesce("at", F.array().cast("array<int>"))).withColumn(
        "chance", F.coalesce("chance", F.array().cast("array<double>"))).mapInArrow(
        measured, f"doc_id {kind}, lang string, version long, perplexity double")


def _lang() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit(""))


def _judged(docs: DataFrame, labels: DataFrame, quantile: float, margin: float) -> DataFrame:
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    scores = saved(perplexities(docs.select("doc_id", _lang().alias("lang"), F.xxhash64("text").alias("version"), "text"), trusted))
    limit = (F.percentile_approx("perplexity", quantile, 10_000) * margin).alias("limit")
    good = scores.join(trusted, "doc_id")
    overall = good.agg(limit).first()[0]
    limits = saved(scores.select("lang").distinct().join(good.groupBy("lang").agg(limit), "lang", "left").select(
        "lang", F.coalesce("limit", F.lit(overall).cast("double")).alias("limit")))
    return scores.join(limits, "lang").withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)))


def classify(docs: DataFrame, labels: DataFrame, quantile: float = 0.99, margin: float = 1.5) -> DataFrame:
    """doc_id, lang, perplexity, limit and kept of every document.

    The model learns from all documents whose label has quality 1. A document is rejected if its
    perplexity exceeds ``margin`` times the ``quantile`` of these documents in its language (in all
    languages where there are none). Null and empty texts have no perplexity and are kept, as is
    everything if there is no trusted text. A null language counts as one of its own ('').
    """
    return _judged(docs, labels, quantile, margin).select("doc_id", "lang", "perplexity", "limit", "kept")


def good_documents(docs: DataFrame, labels: DataFrame, quantile: float = 0.99, margin: float = 1.5) -> DataFrame:
    """The rows of ``docs`` that :func:`classify` keeps, with all their columns."""
    return set_aside(docs, {"_id", "_lang", "_version"}, lambda named: _good_documents(named, labels, quantile, margin))


def _good_documents(docs: DataFrame, labels: DataFrame, quantile: float, margin: float) -> DataFrame:
    # Rows may share a doc_id; each is judged by its own text and language.
    bad = _judged(docs, labels, quantile, margin).where("not kept").select(
        F.col("doc_id").alias("_id"), F.col("lang").alias("_lang"), F.col("version").alias("_version"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (_lang() == F.col("_lang")) & (F.xxhash64("text") == F.col("_version"))
    return docs.join(bad, same, "left_anti")


def classify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the ``documents`` table by a model of its documents that ``labels`` trusts."""
    return classify(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
