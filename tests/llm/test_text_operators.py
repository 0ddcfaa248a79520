"""Text operators against plain Python versions, on small texts made up for the tests."""
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlog.llm import contamination, language, packing, scoring, sharding, similar, substrings, toxicity
from fleetlog.llm.numbering import merge_passes

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, size string, n long, score string"  # with columns named like results


def fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Random sentences with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(4)
    vocabulary = ["The", "the", "été", "x1", "a,b", "of", *(f"w{k}" for k in range(60))]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 150))) for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=50))
    near = [t.replace(" the ", " THE ", 1) + " end" for t in base[:10]]
    odd = [None, "", " \t\n", "one", "one", "!!! 123", "same " * 90, passage, "ü ß 　 x", base[3] + "\n" + passage, "z " * 3000]
    return list(enumerate(base + near + base[:5] + [f"{t} {passage} {t}" for t in base[20:24]] + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s", 1, "x") for i, t in texts], SCHEMA).repartition(3)


def test_near_duplicates(docs, texts):
    sets, parent = {}, {i: i for i, _ in texts}
    for i, t in texts:
        w = WORDS.findall(fold(t))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    def top(k):
        return k if parent[k] == k else top(parent[k])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                parent[max(top(a), top(b))] = min(top(a), top(b))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.near_duplicates(docs).collect()}
    assert got == {i: (len(s), top(i)) for i, s in sets.items()}


def test_repeated_passages(docs, texts):
    words = {i: WORDS.findall(t or "") for i, t in texts}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected = {}
    for i, w in words.items():
        gone = {p for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for p in range(k, k + 35)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeats(docs).collect()}
    assert got == expected
    cut = substrings.cut_repeats(docs)
    assert cut.schema == docs.schema
    assert all(r.text == (expected[r.doc_id][2] if expected[r.doc_id][1] else dict(texts)[r.doc_id]) for r in cut.collect())


def test_marginals_over_long_clean_stretches():
    rng = np.random.default_rng(4)
    model = toxicity.Model(toxicity.Lexicon.of(np.zeros(0, np.uint64), np.zeros(0)), np.ones(1), -2.0, np.array([[3.0, -3.0], [-3.0, 4.0]]), np.ones(3))
    sizes, places = [1, 40, 900, 5000], [[0], [3, 4, 39], [0, 250, 700, 899], [2500]]
    odds = rng.normal(2, 2, (sum(map(len, places)), 1))
    place = np.concatenate(places)
    first = np.cumsum([0, *map(len, places)])
    got = toxicity.marginals(toxicity.Found(place, place, place, odds, first, np.array(sizes)), model)
    move = np.exp(model.transitions)
    for text, size in enumerate(sizes):
        own = slice(first[text], first[text + 1])
        emit = np.tile([1.0, np.exp(model.bias)], (size, 1))
        emit[place[own], 1] = np.exp(odds[own, 0] + model.bias)
        forward, backward = emit / emit.sum(axis=1, keepdims=True), np.ones((size, 2))
        for t in range(1, size):
            forward[t] = forward[t - 1] @ move * emit[t]
            forward[t] /= forward[t].sum()
            backward[-1 - t] = move @ (backward[-t] * emit[-t])
            backward[-1 - t] /= backward[-1 - t].sum()
        both = forward * backward
        assert got[own] == pytest.approx((both[:, 1] / both.sum(axis=1))[place[own]], abs=1e-9)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_phrases(spark, docs, texts, block_bytes):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, " ".join((texts[2][1] or "").split()[:15])), (10, "one"), (2, None), (3, "!!"), (10, texts[7][1]), (4, "not there")]
    windows = {}
    for item, text in items:
        w = word.findall(fold(text))
        for k in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    expected = {}
    for i, t in texts:
        w, hit, found = word.findall(fold(t)), set(), set()
        for phrase, owners in windows.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k : k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found |= owners
        expected[i] = (len(w), hit, sorted(found))
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    got = {r.doc_id: (r.n_words, {k for a, b in r.spans for k in range(a, b)}, r["items"]) for r in found.collect()}
    assert got == expected
    clean = {r.doc_id: len(word.findall(fold(r.text))) for r in contamination.remove_spans(docs, found).collect()}
    assert all(clean[i] <= n - len(hit) for i, (n, hit, _) in expected.items())


def test_scores(docs, texts):
    tokens = {i: [*WORDS.findall(fold(t)), None] for i, t in texts}
    counts = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total = sum(counts.values())
    for segment in (1 << 20, 100):  # one segment, and many
        got = {r.doc_id: r for r in scoring.score_texts(docs, docs.where("doc_id % 3 <> 0"), segment_bytes=segment).collect()}
        for i, ws in tokens.items():
            base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
            assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
            assert got[i].base_score == pytest.approx(base) and got[i].score < 0


def test_rows_with_missing_or_repeated_ids_stay_apart_over_many_passes(spark):
    rows = [(None, "alpha beta"), (None, "beta"), (None, None), (None, None), (None, ""), (1, "alpha beta gamma"), (1, "delta"), *[(1, "delta")] * 5]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once, often = (sorted(tuple(round(v, 9) if isinstance(v, float) else str(v) for v in r) for r in scoring.score_texts(docs, docs, segment_bytes=b).collect())
                   for b in (1 << 20, 10))
    assert len(once) == len(rows) and once == often
    items = spark.createDataFrame([(i, w) for i, w in enumerate(["alpha", "beta gamma", "delta", "beta"])], "item_id long, text string")
    once, often = (sorted(map(str, contamination.find_contamination(docs, items, block_bytes=b).collect())) for b in (1 << 20, 2))
    assert len(once) == len(rows) and once == often


def test_merged_rows_are_repeated_in_parts(spark):
    rows = spark.createDataFrame([(None, 1)] * 7 + [(2, 5)], "k long, v long")
    got = merge_passes([rows, rows, rows], ["k"], {"v": F.sum("v")}, copies_at_once=3)
    assert Counter(map(tuple, got.collect())) == {(None, 3): 7, (2, 15): 1}


def test_pairs_seen_once_count(spark):
    training = spark.createDataFrame([(1, "alpha beta"), (2, "gamma delta")], "doc_id long, text string")
    docs = spark.createDataFrame([(1, "alpha beta"), (2, "alpha delta")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in scoring.score_texts(docs, training).collect()}
    frequency = (1 + 0.1) / (6 + 0.1 * 6)
    seen, unseen = (math.log10(n + scoring.STRENGTH * frequency) for n in (1, 0))
    assert score[1] - score[2] == pytest.approx(seen - unseen)


def test_scores_are_probabilities(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("abcdef", [60, 20, 9, 5, 2, 1], k=rng.randint(1, 60))) for _ in range(150)]
    tokens = [[*t.split(), None] for t in texts]
    counts = Counter(w for ws in tokens for w in ws)
    pairs = Counter(p for ws in tokens for p in zip([None, *ws], ws))
    total, strength = counts.total(), scoring.STRENGTH

    def stored(n):
        return 2 ** (n.bit_length() - 1) if n else 0

    def chance(before, w):
        frequency = (stored(counts[w]) + 0.1) / (total + 0.1 * (len(counts) + 1))
        return (stored(pairs[before, w]) + strength * frequency) / (counts[before] + strength)

    assert all(0.5 < sum(chance(before, w) for w in [*counts, "unheard"]) <= 1 for before in [*counts, "unheard"])
    docs = [*enumerate(f"{a} {b}" for a in "abcdefx" for b in "abcdefx"), (100, "")]
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in scoring.score_texts(spark.createDataFrame(docs, "doc_id long, text string"), training).collect()}
    right = [got[i] == pytest.approx(sum(math.log10(chance(b, w)) for b, w in zip([None, *t.split()], [*t.split(), None]))) for i, t in docs]
    assert sum(right) > 0.7 * len(right), right  # the filter may take a pair for one that occurred more often


def test_ids_of_texts_with_white_space_at_their_edges():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(8)
    parts = ["\n", "\n", " ", " ", "\t", "\u3000", "\u00a0", "x", "foo", "World", "\u201cq", "é", "1", "'s", "<", "<|endoftext|>"]
    texts = ["hello\n\n", "World", " x\n", "\n", " foo", "", "\n\n", "\n\nfoo", " ", "a  <|endoftext|>", None, "ordinary text"]
    texts += ["".join(rng.choices(parts, k=rng.randint(0, 7))) for _ in range(3000)]
    for column in (texts, texts[:1], texts[3:4], texts[::-1]):
        got = dict(packing.document_tokens(pa.array(column, pa.string()), os.path.join(folder, packing.VOCABULARY)))
        for row, text in enumerate(column):
            assert got[row].tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], text


def test_packing_holds_every_id_once(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, capacity=64).collect()
    for i, t in texts:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:k]) for k in range(len(pieces))]
        assert sum(p[1] for p in pieces) == len(ids)
        for start, length, crc in pieces:
            assert crc == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[start : start + length]))
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.setdefault(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] += r.length
    assert max(sequences.values()) <= 64


def test_shards_keep_equal_texts_together(docs, texts):
    rows = sharding.shard_documents(docs, shards=3).collect()
    assert len(rows) == len(texts)
    shard_of = {}
    for r in rows:
        assert shard_of.setdefault(dict(texts)[r.doc_id] or "", r.shard) == r.shard
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_models_on_held_out_texts(spark):
    rng = random.Random(1)
    make = {"xx": lambda: "".join(rng.choices("abcde ", k=80)), "yy": lambda: "".join(rng.choices("vwxyzü ", k=80))}
    rows = [(k, make[lang](), lang, None) for k, lang in enumerate(["xx", "yy"] * 150)]
    rows = [(k, t + (" vile" if k % 5 == 0 else ""), lang, int(k % 5 == 0)) for k, t, lang, _ in rows]
    df = spark.createDataFrame([*rows, (900, None, None, None), (901, "12 !", "xx", 0), (902, "", "yy", None)],
                               "doc_id long, text string, lang string, toxic int")
    training = df.where("doc_id % 4 <> 0")
    langs = {r.doc_id: r for r in language.identify_languages(df, language.train(training)).collect()}
    assert sum(langs[k].lang_pred == lang for k, _, lang, _ in rows if k % 4 == 0) >= 70
    assert {langs[k].lang_pred for k in (900, 901, 902)} == {"und"}
    scores = {r.doc_id: r for r in toxicity.score_toxicity(df, toxicity.train(training, training)).collect()}
    assert all((scores[k].score >= 0.7) == bool(toxic) for k, _, _, toxic in rows)
    spans = scores[0].spans
    assert [rows[0][1].encode()[a:b] for a, b in spans] == [b"vile"]
    assert len(scores) == 303 and 0 <= scores[900].score < 0.7


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert language.train(none.withColumn("lang", F.lit("en"))) is None
    for result in (similar.near_duplicates(none), substrings.remove_repeats(none), scoring.score_texts(none, none),
                   packing.pack_documents(none), sharding.shard_documents(none), contamination.find_contamination(none, items),
                   contamination.find_contamination(none, items.limit(0)), language.identify_languages(none, None)):
        assert result.count() == 0
