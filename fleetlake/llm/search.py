"""Ranking documents for many queries at once, with an index in strata of equal length normaliser.

A document's score for an item sums, over the item's terms, the term's weight times an impact that
depends only on how often the document has the term and on its normaliser. So documents of one
normaliser form a stratum, its postings are sorted by frequency, and each frequency's impact is
computed once. The highest impacts bound what any document of the stratum can score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import stored

#: Letters, digits and all bytes beyond ASCII make up terms; A-Z become a-z, other bytes part them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Documents indexed together in a task, characters of items searched in one pass, bytes cut into words at once.
DOCUMENTS_AT_ONCE, ITEM_CHARACTERS, BYTES_AT_ONCE = 20_000, 100_000, 8 << 20
#: Parts of the score: a term's weight is in thousandths, an impact in millionths.
WEIGHT_UNIT, IMPACT_UNIT, SATURATION = 1000, 1_000_000_000, 12


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size."""
    letters, at = (text or "").encode("utf-8", "replace").translate(TERM_BYTES), 0
    while at < len(letters):
        end = letters.find(b" ", at + BYTES_AT_ONCE)
        end = len(letters) if end < 0 else end
        yield letters[at:end].split()
        at = end


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, its number n of terms, and for terms of the vocabulary their numbers and frequencies.

    Documents without any term, and rows without a doc_id, get no row.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, often = [], [], []
            for text in batch.column(1):
                n, held = 0, Counter()
                for words in terms(text.as_py()):
                    n += len(words)
                    held.update(filter(vocabulary.__contains__, words))
                sizes.append(n)
                found.append([vocabulary[word] for word in held])
                often.append(list(held.values()))
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, lists),
                                              pa.array(often, lists)], ["doc_id", "n", "terms", "tf"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        counted, "doc_id long, n long, terms array<int>, tf array<int>").where("n > 0")


class Strata:
    """The documents of one task by normaliser, with their postings by term and frequency."""

    def __init__(self, doc_id: np.ndarray, m: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray):
        order = np.lexsort((doc_id, m))
        self.doc_id, m, place = doc_id[order], m[order], np.argsort(order)
        doc = place[doc]
        self.m, self.first = np.unique(m, return_index=True)
        self.stratum = np.searchsorted(self.m, m)[doc]
        order = np.lexsort((tf, term, self.stratum))
        self.doc, self.term, self.stratum, tf = doc[order], term[order], self.stratum[order], tf[order]
        # One division for each frequency of a stratum, not for each posting.
        pairs, which = np.unique(np.stack([self.m[self.stratum], tf]), axis=1, return_inverse=True)
        self.impact = (IMPACT_UNIT * pairs[1] // (WEIGHT_UNIT * pairs[1] + SATURATION * pairs[0]))[which.ravel()]
        self.cuts = np.searchsorted(self.stratum, np.arange(len(self.m) + 1))
        self.first = np.append(self.first, len(doc_id))

    def bounds(self, weights: np.ndarray) -> np.ndarray:
        """For each item and stratum, a score that none of its documents exceeds."""
        last = np.flatnonzero(np.diff(self.stratum * weights.shape[1] + self.term, append=-1))
        highest = np.zeros((weights.shape[1], len(self.m)), weights.dtype)
        highest[self.term[last], self.stratum[last]] = self.impact[last]
        return weights @ highest

    def scores(self, stratum: int, weights: np.ndarray) -> np.ndarray:
        """The score of each of the stratum's documents (in ascending doc_id) for each item."""
        held = slice(*self.cuts[stratum:stratum + 2])
        present, row = np.unique(self.term[held], return_inverse=True)
        impacts = np.zeros((len(present), self.first[stratum + 1] - self.first[stratum]), weights.dtype)
        impacts[row, self.doc[held] - self.first[stratum]] = self.impact[held]
        return weights[:, present] @ impacts


def best_documents(strata: Strata, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """doc_id and score of the ``k`` best documents of each item; a score of 0 marks a free place.

    Strata that promise most come first. One is passed over by items that have ``k`` better documents.
    """
    ids = np.full((len(weights), k), np.iinfo(np.int64).max)
    top = np.zeros((len(weights), k), weights.dtype)
    bounds = strata.bounds(weights)
    for stratum in np.argsort(-bounds.max(axis=0), kind="stable"):
        asks = np.flatnonzero((bounds[:, stratum] >= top[:, -1]) & (bounds[:, stratum] > 0))
        if not len(asks):
            continue
        new = strata.scores(stratum, weights[asks])
        own = strata.doc_id[strata.first[stratum]:strata.first[stratum + 1]]
        score = np.concatenate([top[asks], new], axis=1)
        doc = np.concatenate([ids[asks], np.broadcast_to(own, new.shape)], axis=1)
        best = np.lexsort((doc, -score), axis=1)[:, :k]
        top[asks], ids[asks] = np.take_along_axis(score, best, 1), np.take_along_axis(doc, best, 1)
    return ids, top


def _search(docs: DataFrame, items: list[tuple[int | None, str | None]], k: int) -> DataFrame | None:
    asked = [Counter(word for words in terms(text) for word in words) for _, text in items]
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*asked)))}
    if not vocabulary:
        return None
    index = stored(postings(docs, vocabulary))
    documents, length = index.agg(F.count("*"), F.sum("n")).first()
    if not documents:
        return None
    holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row a term asked for
    weight = [math.floor(WEIGHT_UNIT * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))]
    terms_of = [[(vocabulary[word], n * weight[vocabulary[word]]) for word, n in words.items()] for words in asked]
    # Doubles hold whole numbers up to 2 ** 53 exactly; beyond, integers are multiplied, which is slower.
    exact = max(sum(w for _, w in words) for words in terms_of) * (IMPACT_UNIT // WEIGHT_UNIT) < 2 ** 53

    def ranked(table: pa.Table) -> pa.Table:
        weights = np.zeros((len(items), len(vocabulary)), np.float64 if exact else np.int64)
        for row, words in zip(weights, terms_of):
            for term, w in words:
                row[term] = w
        found, often = table["terms"].combine_chunks(), table["tf"].combine_chunks()
        doc = np.repeat(np.arange(len(table)), found.value_lengths().to_numpy())
        strata = Strata(table["doc_id"].to_numpy(), table["m"].to_numpy(), doc, found.flatten().to_numpy().astype(np.int64),
                        often.flatten().to_numpy().astype(np.int64))
        ids, top = best_documents(strata, weights, k)
        number, place = np.nonzero(top)
        return pa.table({"number": number, "doc_id": ids[number, place], "score": top[number, place].astype(np.int64)})

    groups = -(-documents // DOCUMENTS_AT_ONCE)
    normaliser = F.expr(f"75 + (25 * n * {documents}L) div {length}L")
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    found = index.select("doc_id", normaliser.alias("m"), "terms", "tf", group.alias("part")).where("size(terms) > 0").groupBy(
        "part").applyInArrow(ranked, "number long, doc_id long, score long")
    rank = F.expr("row_number() over (partition by number order by score desc, doc_id)")
    names = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "number long, item_id long")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).join(names, "number").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` documents that answer each item's text best.

    Scores are above 0; equal ones are ranked by ascending doc_id. Every row of ``items`` is a query of its
    own, also where an item_id repeats or is null; one without terms finds nothing. Documents without a
    doc_id are left out. Other columns are ignored. Items are searched for in lots of bounded size, each
    in one pass over all documents.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    lots = characters // ITEM_CHARACTERS + 1
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for lot in range(lots):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(lots)) == lot)
        found = _search(docs, [tuple(row) for row in part.collect()], k)
        if found is not None:
            results = results.unionByName(found)
    return results


def search_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents of the ``documents`` table that answer each ``benchmark`` item best."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
