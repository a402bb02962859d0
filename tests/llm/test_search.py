"""Ranked search returns what scoring every document for every item gives."""

import math
import random
import re
from collections import Counter

from fleetlake.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _brute_force(docs, items, k):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs if _terms(text)]
    total = sum(sum(c.values()) for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m = 75 + 25 * sum(c.values()) * len(counted) // total
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_matches_brute_force_in_several_tasks_and_lots(spark, monkeypatch):
    chance = random.Random(3)
    # Made-up words; rare and common ones, repeats, ties, odd characters.
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "a_b", "x\x00y", "Z9", "日本"]
    text = lambda n: " ".join(words[min(int(chance.expovariate(0.08)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(chance.choice([1, 5, 5, 30, 200]))) for i in range(400)]
    docs += [(1000 + i, docs[3][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "..."), (2003, "w1 " * 30_000)]
    items = [(i, text(12)) for i in range(30)] + [(50, "w1 w1 W1"), (51, None), (52, "unheard-of"), (53, "")]
    monkeypatch.setattr(search, "ITEM_CHARACTERS", 500)
    monkeypatch.setattr(search, "DOCUMENTS_AT_ONCE", 100)
    monkeypatch.setattr(search, "BYTES_AT_ONCE", 1000)
    got = search.search(spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, rank int, n int"),
                        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int"), 7)
    assert sorted(map(tuple, got.collect())) == _brute_force(docs, items, 7)


def test_empty_tables_and_rows_without_ids(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    found = lambda d, i: [tuple(r)[:3] for r in search.search(spark.createDataFrame(d, docs), spark.createDataFrame(i, items)).collect()]
    assert found([], [(1, "a")]) == found([(1, "a")], []) == found([(1, "a")], [(1, None)]) == []
    assert found([(None, "a"), (4, "a b"), (5, "c")], [(None, "a")]) == [(None, 1, 4)]
