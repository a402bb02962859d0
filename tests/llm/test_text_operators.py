"""The text operators against brute force, on small rows that are made up here."""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from fleetlake.llm import conversations, embeddings, graph, packing, piece_encoding, pieces, quality, sharding, simhash, sketches, token_counts

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("aeioustnrl", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with copies, near copies, nulls, empty texts and odd white space."""
    rng = random.Random(1)
    texts = [prose(rng, rng.choice([3, 40, 300])) for _ in range(40)]
    texts += [texts[1], texts[1], texts[2] + " more", None, "", "  \n\n ", "one", "tab\tand  two spaces   \U0001F600 <|endoftext|> a▁b\n x", "x" * 5000]
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def groups(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, i) for i in range(40, 50)] + [(60, 60), (None, 3)]
    found = dict(map(tuple, graph.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(40, 51), 40)}


def test_packing(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        found = packing.token_pieces(docs, file.read(), capacity=64)
    ids = {}
    for r in sorted(found.collect(), key=lambda r: (r.doc_id, r.piece)):
        part = np.frombuffer(r.ids, "<u4").tolist()
        assert len(part) == r.length <= 64 and r.start == len(ids.get(r.doc_id, [])) and (r.length == 64 or r.piece == 0)
        ids.setdefault(r.doc_id, []).extend(part)
    assert ids == {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    packed = packing.pack(found, 64, per_group=50).collect()
    assert len(packed) == found.count()
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert packing.packed_documents(nothing).count() == 0


def test_pieces_without_doc_id_are_packed_in_several_groups(spark):
    table = spark.range(1000).selectExpr("cast(null as long) as doc_id", "0 as piece", "5 as length")
    sizes = [r["count"] for r in packing.pack(table, 64, per_group=100).groupBy(F.expr("sequence_id >> 32")).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 200


def test_two_pieces_replace_the_smallest():
    # 6 + 3 leaves a gap of 1, which 2 + 2 in place of the 3 closes.
    assert sorted(map(len, packing.best_two_fit([6, 3, 2, 2], 10))) == [1, 3]


def test_simhash_groups(docs, nothing):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [int(rows[i].fingerprint, 16) for i in range(len(rows))]
    near = [(i, j) for i, j in combinations(range(len(rows)), 2) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert [rows[i].component_id for i in range(len(rows))] == groups(len(rows), near)
    assert prints[43] == prints[44] == 0
    assert simhash.near_duplicates(nothing).count() == 0


def test_close_fingerprints_at_any_threshold(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(60)]
    values = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 6))) for b in base for _ in range(4)}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    table = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    for distance in (0, 3, 5):
        found = {frozenset(map(int, r)) for r in simhash.close_pairs(table, distance).collect()}
        assert found == {frozenset((signed(a), signed(b))) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= distance}


def test_pieces_match_the_library(docs, nothing):
    import sentencepiece

    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = piece_encoding.encode(docs, model)
    decoded = {r.doc_id: r for r in piece_encoding.decode(encoded, model).collect()}
    counts = dict(map(tuple, token_counts.count_tokens(docs, model).collect()))
    for r in docs.collect():
        assert decoded[r.doc_id].text == (r.text or "").replace("▁", " ")
        assert decoded[r.doc_id].ids == library.encode(r.text or "")
        assert counts[r.doc_id] == len(decoded[r.doc_id].ids)
    assert piece_encoding.encode(nothing, model).count() == token_counts.count_tokens(nothing, model).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="aeinorst hlT'.1\u2581é日\n", max_size=40))
def test_merging_order_matches_the_library(text):
    import sentencepiece

    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert np.frombuffer(piece_encoding.encode_texts([text], model)[0], "<i4").tolist() == library.encode(text)


def sums_of_chances(trusted):
    """For each two characters in a row, and for two that never are, the sum of all characters' chances after them."""
    texts = [r.text for r in trusted.collect()]
    lots = quality.count_by_lot(trusted.selectExpr("doc_id", "lang", "0L version", "text"))
    known, unknown = sorted({*"".join(texts), chr(quality.REPEAT)}), "\u4e00"
    code = lambda gram: sum(ord(c) << quality.BITS * (2 - i) for i, c in enumerate(gram))
    contexts = sorted({t[i:i + 2] for t in texts for i in range(len(t) - 1)} | {"\n\n", "ZZ"})
    asked = trusted.sparkSession.createDataFrame([(code(c + s),) for c in contexts for s in [*known, unknown]], "code long")
    found = dict(map(tuple, quality.chances(asked, quality.trigram_counts(lots, trusted.select("doc_id"))).collect()))
    others = quality.CODES - len(known)
    return [sum(found[code(c + s)] for s in known) + others * found[code(c + unknown)] for c in contexts]


def test_quality(spark, docs, nothing):
    rng = random.Random(4)
    good = [(i, prose(rng, 80), "en") for i in range(60)]
    bad = [(100 + i, prose(rng, 80).upper().replace(" ", "!! "), "en") for i in range(5)] + [(110, "word " * 80, "xx"), (111, None, None), (112, "", "en")]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(100, 0, 0), (None, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.classify(table, labels).where("kept").collect()}
    assert kept == {*range(60), 111, 112}
    assert {r.doc_id for r in quality.good_documents(table, labels).collect()} == kept
    assert np.allclose(sums_of_chances(table.where("doc_id < 40")), 1, atol=1e-3)
    assert quality.classify(docs, labels.limit(0)).where("kept").count() == docs.count()
    assert quality.classify(nothing, labels).count() == 0


def kneser_ney(texts):
    """The chance of a character after two others, from plain dictionaries."""
    orders = [Counter(), Counter(), Counter(t[i:i + 3] for t in ("\n\n" + t for t in texts) for i in range(len(t) - 2))]
    for k in (1, 0):
        orders[k] = Counter(gram[1:] for gram in orders[k + 1])
    least = []
    for counts in orders:
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2])
        least.append([min(max(k - (k + 1) * y * (n[k + 1] / n[k] if n[k] else 0), 0.1), k) for k in (1, 2, 3)])

    def chance(gram):
        if not gram:
            return 1 / 0x110000
        counts, less = orders[len(gram) - 1], least[len(gram) - 1]
        seen = [n for other, n in counts.items() if other[:-1] == gram[:-1]]
        if not seen:
            return chance(gram[1:])
        taken = lambda n: less[min(n, 3) - 1] if n else 0
        return (counts[gram] - taken(counts[gram]) + sum(map(taken, seen)) * chance(gram[1:])) / sum(seen)

    return chance


def test_perplexity_matches_plain_counting(spark):
    # Made-up texts. Characters 256 code points apart tell texts apart as any others do.
    texts = ["the cat sat on the mat", "the rat ate the oats", "\u4e00\u4e8c\u4e09 \u4e00\u4e8c", "that hat", "\u4f00\u4f8c\u4f09 \u4f00\u4f8c", "zq\U0001F600", ""]
    chance = kneser_ney(texts[:3])
    expected = {i: np.exp(-sum(np.log(chance(t[j:j + 3])) for t in ["\n\n" + text] for j in range(len(text))) / (len(text) + quality.CERTAIN))
                for i, text in enumerate(texts) if text}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("doc_id", "'' lang", "0L version", "text")
    found = {r.doc_id: r.perplexity for r in quality.perplexities(docs, docs.where("doc_id < 3").select("doc_id")).collect()}
    assert found.pop(6) is None and found == pytest.approx(expected)
    assert found[4] > 2 * found[2]


def test_good_documents_tell_all_characters_apart(spark):
    # Made-up texts of ten characters. The bad ones have others, 3200 code points further on.
    rng = random.Random(10)
    good = [prose(rng, 60).translate({ord(c): 0x4E00 + i for i, c in enumerate("aeioustnrl")}) for _ in range(30)]
    bad = [text.translate({0x4E00 + i: 0x4E00 + 3200 + i for i in range(10)}) for text in good[:3]]
    # Rows may share a doc_id or have none.
    rows = [*enumerate(good), (None, good[0]), (0, bad[0]), (None, bad[1]), (90, bad[2])]
    docs = spark.createDataFrame([(i, t, "zh") for i, t in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(1, 30)], "doc_id long, quality int")
    assert sorted(r.text for r in quality.good_documents(docs, labels).collect()) == sorted([*good, good[0]])


def test_sketches(spark):
    rng = random.Random(5)
    a, b = prose(rng, 2000).split(), prose(rng, 1000).split()
    texts = [(0, " ".join(a)), (0, " ".join(a[1000:] + b)), (1, "two words"), (1, None), (1, " ")]
    table = spark.createDataFrame(texts, "part int, text string").select("part", "text", sketches.sketch(F.col("text")).alias("sketch"))
    one, two, short, null, blank = (r.sketch for r in table.collect())
    assert null == blank == [] and len(short) == 1
    pair = spark.createDataFrame([(one, two)], "a array<long>, b array<long>")
    likeness, share, n = pair.select(sketches.resemblance(F.col("a"), F.col("b")), sketches.containment(F.col("a"), F.col("b")),
                                     sketches.distinct_shingles(F.col("a"))).first()
    assert abs(likeness - 1 / 3) < 0.15 and abs(share - 0.5) < 0.2 and abs(n - 1996) < 600
    merged = {r.part: r.sketch for r in sketches.merged(table, "part").collect()}
    assert merged == {0: sorted({*one, *two})[:sketches.K], 1: short}


def test_conversations(spark):
    # Invented turns: 2 begins 1, 3 equals 1, 4 differs in its first turn, 5 repeats a row.
    said = {1: "abcd", 2: "ab", 3: "abcd", 4: "xb", 5: "pq"}
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", t) for c, text in said.items() for i, t in enumerate(text)]
    rows += [(5, 1, "assistant", "q"), (6, None, None, None), (None, 0, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in conversations.render(table, conversations.maximal(table)).collect()}
    assert {c: r.n_turns for c, r in found.items()} == {1: 4, 4: 2, 5: 2, 6: 1}
    assert found[5].text == "<|user|>\np\n<|end|>\n<|assistant|>\nq\n<|end|>\n"
    assert found[6].text == "<|unknown|>\n\n<|end|>\n"


def test_sharding(docs, nothing, scratch_dir):
    placed, changed = sharding.place(docs, "source", 4)
    stored = sharding.rewrite(placed, changed, scratch_dir + "/shards")
    assert sorted(stored.select("doc_id", "text").collect(), key=lambda r: r.doc_id) == docs.select("doc_id", "text").orderBy("doc_id").collect()
    sizes = [r[0] for r in stored.groupBy("shard").agg({"n_chars": "sum"}).select("sum(n_chars)").collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) < 5000
    assert sharding.place(nothing, "source", 4)[0].count() == 0
    assert sharding.fewest_moves([10, 2], [4, 4, 4]) == {(0, 0): 4, (1, 1): 2, (0, 1): 2, (0, 2): 4}


def test_close_vectors(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(30, 8))
    rows = [*base, *(base + rng.normal(size=base.shape) * 0.15), *base[:5], *(base[:3] * 2), np.zeros(8)]
    unit = [r / (np.linalg.norm(r) or 1) for r in rows]
    near = [(i, j) for i, j in combinations(range(len(rows)), 2) if unit[i] @ unit[j] >= 0.95]
    vectors = [[float(x) for x in r] for r in rows] + [None, [], [1.0, None], [float("nan")] * 8, [1.0] * 3]
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()}
    assert [found[i].component_id for i in range(len(vectors))] == groups(len(vectors), near)
    assert [found[i].n_links for i in range(len(vectors))] == [sum(i in pair for pair in near) for i in range(len(vectors))]
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
