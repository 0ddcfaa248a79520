"""Removing passages that occur more than once anywhere in a corpus, by seed and extend.

Of every 35 consecutive words, the 12-word run with the smallest hash is the seed.  Equal passages have
equal seeds at equal places, so only documents that share a seed can share a passage.  A first pass finds
the seeds that repeat.  A second pass extends each of those to both sides, over all passages that have it
as their seed, and compares the extensions of all its occurrences at once: passages found elsewhere too
are repeats, and repeats that overlap join to maximal spans.

Within a slice of texts, repeated passages are recognised on the spot and sent on once, so a text copied
any number of times costs no more than one copy per slice.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.contamination import expand
from fleetlog.llm.repeats import in_buckets, number_of_buckets, repeated_keys, text_keys
from fleetlog.llm.words import runs, split_words, text_slices
from fleetlog.session import materialize
from fleetlog.sources.tables import read_table

PASSAGE_WORDS = 35
SEED_WORDS = 12


def seeds(data: np.ndarray, offsets: np.ndarray, length: int = PASSAGE_WORDS) -> tuple:
    """Words, and for every passage of ``length`` words its first word, its seed's first word and the seed."""
    words = split_words(data, offsets, fold=False)
    grams = np.full(len(words.hash), np.iinfo(np.uint64).max, np.uint64)
    at, hashes = runs(words, SEED_WORDS)
    grams[at] = hashes
    span = length - SEED_WORDS + 1  # seeds that fit into a passage
    last = np.repeat(words.first[1:], np.diff(words.first))
    start = np.flatnonzero(np.arange(len(grams)) + length <= last)
    least, where, width = grams, np.arange(len(grams)), 1
    while width < span:  # smallest of twice as many each time; the last step overlaps
        step = min(width, span - width)
        later, later_at = np.roll(least, -step), np.roll(where, -step)
        right = later < least
        least, where = np.where(right, later, least), np.where(right, later_at, where)
        width += step
    return words, start, where[start], least[start]


def passage_seeds(data: np.ndarray, offsets: np.ndarray, length: int = PASSAGE_WORDS) -> np.ndarray:
    """Each place where a passage has its seed, once."""
    _, _, where, seed = seeds(data, offsets, length)
    _, at = np.unique(where, return_index=True)
    return seed[at]


def spans_of(start: np.ndarray, length: int) -> np.ndarray:
    """Maximal word ranges covered by passages with these ascending first words, as flat pairs."""
    if not len(start):
        return np.zeros(0, np.int32)
    new = np.flatnonzero(np.concatenate(([True], start[1:] > start[:-1] + length)))
    ends = start[np.append(new[1:], len(start)) - 1] + length
    return np.stack([start[new], ends], axis=1).ravel().astype(np.int32)


def rows_by_document(ids: np.ndarray, start: np.ndarray, length: int) -> pa.Table:
    """Spans of repeated passages, one row per document."""
    order = np.lexsort((start, ids))
    ids, start = ids[order], start[order]
    cuts = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1]))) if len(ids) else np.zeros(0, np.int64)
    return pa.table({"id": pa.array(ids[cuts], pa.int64()),
                     "spans": pa.array([spans_of(s, length).tobytes() for s in np.split(start, cuts[1:])] if len(ids) else [],
                                       pa.binary())})


def repeated_spans(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Spans of words in repeated passages, packed, for the documents (id, text) that have any."""
    repeated = docs.sparkSession.sparkContext.broadcast(
        repeated_keys(docs.select("text"), text_keys(lambda data, offsets: passage_seeds(data, offsets, length)))[0])
    buckets = number_of_buckets(docs)
    columns = ["bucket", "hashes", "ids", "starts", "lengths"]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Passages by bucket of their seed, as runs of neighbours; bucket -1 has repeats found on the spot."""
        for batch in batches:
            numbers = batch.column(0).to_numpy(zero_copy_only=False)
            for lo, _, data, offsets in text_slices(batch.column(1), 8 << 20):
                words, start, _, seed = seeds(data, offsets, length)
                maybe = np.flatnonzero(repeated.value.has(seed))
                start, seed = start[maybe], seed[maybe]
                _, passage = runs(words, length)  # one for each start, in order
                passage = passage[maybe]
                order = np.argsort(passage, kind="stable")
                same = np.zeros(len(order) + 1, bool)
                same[1:-1] = passage[order][1:] == passage[order][:-1]
                here = np.zeros(len(order), bool)  # repeated within the slice
                here[order] = same[1:] | same[:-1]
                first = np.zeros(len(order), bool)
                first[order] = ~same[:-1]
                text = np.searchsorted(words.first, start, "right") - 1
                ids, place = numbers[lo + text], start - words.first[text]
                rows = []
                local = np.flatnonzero(here)
                if len(local):
                    rows.append((-1, b"", ids[local].astype(np.int64).tobytes(), place[local].astype(np.int32).tobytes(), b""))
                bucket = in_buckets(seed, buckets)
                send = np.flatnonzero(first)
                send = send[np.argsort(bucket[send], kind="stable")]
                cuts = np.searchsorted(bucket[send], np.arange(buckets + 1))
                for b in np.flatnonzero(np.diff(cuts)).tolist():
                    own = send[cuts[b] : cuts[b + 1]]
                    new = np.flatnonzero(np.concatenate(([True], (start[own][1:] != start[own][:-1] + 1) | (text[own][1:] != text[own][:-1]))))
                    rows.append((b, passage[own].tobytes(), ids[own][new].astype(np.int64).tobytes(),
                                 place[own][new].astype(np.int32).tobytes(),
                                 np.diff(np.append(new, len(own))).astype(np.int32).tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int32()), *(pa.array([r[k] for r in rows], pa.binary()) for k in range(1, 5))],
                    columns)

    def joined(table: pa.Table | pa.RecordBatch, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    def compare(table: pa.Table) -> pa.Table:
        """Of one bucket's passages from all slices, those that occur in several."""
        hashes, lengths = joined(table, "hashes", np.uint64), joined(table, "lengths", np.int32).astype(np.int64)
        first = joined(table, "starts", np.int32).astype(np.int64)
        start, run = expand(first, first + lengths)
        order = np.argsort(hashes)
        same = np.zeros(len(order) + 1, bool)
        same[1:-1] = hashes[order][1:] == hashes[order][:-1]
        found = order[same[1:] | same[:-1]]
        return rows_by_document(joined(table, "ids", np.int64)[run[found]], start[found], length)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from rows_by_document(joined(batch, "ids", np.int64), joined(batch, "starts", np.int32).astype(np.int64),
                                        length).to_batches()

    extended = materialize(docs.select("id", "text").mapInArrow(
        extend, "bucket int, hashes binary, ids binary, starts binary, lengths binary"), "extended-seeds")
    across = extended.where("bucket >= 0").groupBy("bucket").applyInArrow(compare, "id long, spans binary")
    return across.unionAll(extended.where("bucket < 0").mapInArrow(unpack, "id long, spans binary"))


def covered_words(n: int, spans: list[bytes] | None) -> np.ndarray:
    """Whether each of a text's ``n`` words lies in one of the packed spans."""
    edges = np.zeros(n + 1, np.int64)
    for part in spans or ():
        pairs = np.frombuffer(part, np.int32).reshape(-1, 2)
        np.add.at(edges, pairs[:, 0], 1)
        np.add.at(edges, pairs[:, 1], -1)
    return np.cumsum(edges[:-1]) > 0


def cut_words(text: str | None, spans: list[bytes] | None) -> tuple[int, list[bytes]]:
    """Number of words of a text, and those outside the packed spans."""
    words = (text or "").encode().split()  # bytes split at ASCII white space only
    if not spans:
        return len(words), words
    gone = covered_words(len(words), spans).tolist()
    return len(words), [w for w, x in zip(words, gone, strict=True) if not x]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = PASSAGE_WORDS) -> DataFrame:
    """Cuts all words of passages of ``length`` words that also start anywhere else.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by one space.
    Every occurrence of a repeated passage goes, also within one document; repeated rows therefore lose
    all their long passages.  Null and short texts lose nothing; a row without an id is kept whole.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = repeated_spans(texts, length).groupBy("id").agg(F.collect_list("spans").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                n, words = cut_words(text, found)
                n_words.append(n)
                n_removed.append(n - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.string())], [id_col, "n_words", "n_removed", "kept"])

    return texts.join(spans, "id", "left").mapInArrow(cut, f"{id_col} long, n_words long, n_removed long, kept string")


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = PASSAGE_WORDS) -> DataFrame:
    """The documents, with all their columns, without repeated passages; other texts stay as they are."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = repeated_spans(texts, length).groupBy(F.col("id").alias(id_col)).agg(F.collect_list("spans").alias("_spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b" ".join(cut_words(text, found)[1]).decode() if found else text
                     for text, found in zip(batch.column(text_col).to_pylist(), batch.column("_spans").to_pylist(), strict=True)]
            at = batch.schema.get_field_index(text_col)
            yield batch.set_column(at, text_col, pa.array(texts, pa.string())).drop_columns(["_spans"])

    return docs.join(spans, id_col, "left").select(*docs.columns, "_spans").mapInArrow(cut, docs.schema)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document once repeated passages are gone."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
