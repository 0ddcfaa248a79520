"""Piece encoding and decoding against the sentencepiece library, on texts made up for the tests."""
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from fleetlog.llm import pieces
from fleetlog.llm.words import text_slices


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    bits = ["a", "the", "▁", " ", "  ", "\n", "é", "́", "😀", "\t", "in", " " * 20, "x" * 70, "12", "　", "ㅋ", "<s>", "\0", "'ll"]
    odd = [None, "", " ", "\n", "▁", "same", "same", "no spaces" * 3000, "abc" * 5000, "long text " * 30_000]
    return odd + ["".join(rng.choices(bits, k=rng.randint(1, 40))) for _ in range(500)]


def test_texts_of_any_kind(spark, texts, model, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    rows = pieces.decode_ids(pieces.encode_texts(docs, model).withColumnRenamed("text", "original")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        right = library.encode(texts[r.doc_id] or "")
        assert r.original == texts[r.doc_id] and r.ids == right and r.text == library.decode(right)


def test_query_digests(spark, texts, library, tmp_path):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    expected = spark.createDataFrame(
        [(i, len(ids), ",".join(map(str, ids)), library.decode(ids)) for i, ids in enumerate(library.encode([t or "" for t in texts]))],
        "doc_id long, n long, ids string, text string").select("doc_id", "n", F.sha2("ids", 256), F.sha2("text", 256))
    assert sorted(pieces.encoded_documents(spark, str(tmp_path)).collect()) == sorted(expected.collect())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.decode_ids(pieces.encode_texts(empty)).collect() == []


def test_any_ids_decode_as_in_the_library(model, library):
    rng, words = random.Random(6), pieces.vocabulary(model)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(260), rng.choice([0, 1, 2, 35, 259, 28705])]) for _ in range(rng.randint(0, 9))]
        assert pieces.decode_text(words, np.array(ids, np.int64)) == library.decode(ids)


def test_a_wrong_id_is_noticed(model):
    words = pieces.Vocabulary(model)
    words.merged[words.pairs >= 0] = 300
    ids_of = pieces.PartIds(model)
    ids_of.vocabulary = words
    _, _, data, offsets = next(text_slices(pieces.opened_by_space(pa.array(["the cat"]))))
    with pytest.raises(ValueError, match="differs"):
        ids_of(data, offsets)
