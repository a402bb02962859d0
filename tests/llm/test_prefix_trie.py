"""The trie of conversations' first turns has the figures that walking all conversations gives."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetlake.llm.prefix_trie import Slots, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def _brute_force(conversations):
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[conversations[conv_id][:depth]].append(conv_id)
    children = Counter(key[:-1] for key in members if key)
    leaves, saved = Counter(), Counter()
    for key, held in members.items():
        for depth in range(len(key) + 1):
            leaves[key[:depth]] += not children[key]
            saved[key[:depth]] += (len(held) - 1) * len(key[-1][1]) if key else 0
    ends = lambda key: ",".join(str(c) for c in members[key] if len(conversations[c]) == len(key))
    return sorted((held[0], len(key), members[key[:-1]][0] if key else None, len(held), children[key], leaves[key], saved[key],
                   hashlib.sha256(ends(key).encode()).hexdigest()) for key, held in members.items())


@pytest.mark.parametrize("busy", [10, 10_000])
def test_matches_brute_force(spark, busy):
    chance = random.Random(5)
    # Made-up turns: few different ones, so that conversations share beginnings; one beginning is very common.
    said = [("user", "hi"), ("user", ""), ("", "hi"), ("assistant", "🙂 long answer"), ("user", "h"), ("userh", "i")]
    conversations = {i: tuple(chance.choices(said, k=chance.choice([1, 2, 4, 7]))) for i in range(0, 900, 3)}
    conversations |= {i: (said[0],) * 3 for i in range(5000, 8000, 7)} | {9000: (said[3],) * 60, 9001: ()}
    rows = [(i, turn or None, role or None, text or None, "x", 1) for i, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)]
    chance.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "hi", "x", 1)], SCHEMA), ids, busy)
    assert sorted(map(tuple, got.collect())) == _brute_force(conversations)


def test_empty_tables(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in alone] == [(4, 0, None, 1, 0, 1, 0)]


def test_slots_are_minimal_and_know_strangers():
    digests = np.random.default_rng(1).integers(0, 2 ** 63, (5000, 2)).astype(np.uint64)
    slots = Slots(digests[:4000])
    assert sorted(slots.of(digests[:4000])) == list(range(4000))
    assert set(slots.of(digests[4000:])) == {-1}
