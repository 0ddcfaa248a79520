"""Ranked search against a plain version that scores every document, on texts made up for the tests."""
import math
import random
import re
from collections import Counter

import pytest

from fleetlog.llm import search
from fleetlog.session import materialize


def terms(text):
    folded = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def plain_search(docs, queries, top):
    """Query id, rank, document id and score, for unique query ids."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for q, text in queries:
        scores = []
        for i, c in held:
            m = 25 + 75 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, i is not None, i or 0))
        out += [(q, r, i if known else None, -s) for r, (s, known, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    weights = [1 / (k + 1) for k in range(300)]

    def text(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(words, weights, k=n))

    docs = [(k, text(rng.choice([1, 5, 40, 200]))) for k in range(900)]
    docs += [(1000 + k, docs[k % 3][1]) for k in range(60)]  # copies, which tie
    docs += [(2000, None), (2001, ""), (2002, "!? --"), (2003, "Été W7 w7's"), (2004, "w1 " * 30_000), (None, "w7 w9")]
    queries = [(k, text(rng.choice([1, 3, 30]))) for k in range(40)]
    return docs, [*queries, (100, None), (101, "unheard"), (102, "W7 w7 été"), (103, docs[1][1])]


@pytest.mark.parametrize(("parts", "pairs", "at_once"), [(2, search.PAIRS_PER_SHARD, 10_000), (11, 100, 200)])
def test_best_documents(spark, texts, parts, pairs, at_once):
    docs, queries = texts
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(parts)
    asked = spark.createDataFrame([(i, t, "x") for i, t in queries], "item_id long, text string, doc_id string")
    index = materialize(search.build_index(frame, pairs_per_shard=pairs), "test-index")
    assert index.select("shard").distinct().count() == parts
    got = sorted(map(tuple, search.search(index, asked, terms_at_once=at_once).collect()), key=str)
    assert got == plain_search(docs, queries, 10)


def test_query_over_tables(spark, texts, tmp_path):
    docs, queries = texts
    spark.createDataFrame(docs[:200], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(queries, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert sorted(map(tuple, search.documents_for_benchmark(spark, str(tmp_path)).collect()), key=str) == plain_search(docs[:200], queries, 10)


def test_empty_tables(spark):
    docs, queries = (spark.createDataFrame([], f"{i} long, text string") for i in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert search.search(search.build_index(docs), some.toDF("item_id", "text")).collect() == []
    assert search.search(search.build_index(some), queries).collect() == []
