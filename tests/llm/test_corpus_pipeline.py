"""Stages from documents to training sequences, on texts made up for the tests."""
import random

import corpus_pipeline


def test_documents_with_missing_and_repeated_ids_stay_once(spark, tmp_path):
    rng = random.Random(2)
    a, b, c, d, e = (" ".join(f"w{rng.randint(0, 10**6)}" for _ in range(60)) for _ in range(5))
    rows = [(7, a), (7, a), (7, a), (7, b), (None, c), (None, c), (None, d), (9, d), (8, d), (3, e)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, str(tmp_path))
    whole = sorted([(7, a), (7, b), (None, c), (8, d), (3, e)], key=str)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == whole
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, str(tmp_path))
    assert sorted(((r.doc_id, r.text) for r in cut.collect()), key=str) == whole

    phrase = " ".join(b.split()[:12])
    spark.createDataFrame([(1, phrase)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.cut_benchmark_text(spark, cut.unionAll(cut), str(tmp_path)).collect()
    assert len(clean) == 10 and sum(r.text == a for r in clean) == 2
    assert sum(phrase not in r.text and r.text.split() == b.split()[12:] for r in clean) == 2
