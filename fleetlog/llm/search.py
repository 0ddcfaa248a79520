"""Ranked lexical search: the best documents for each of many queries, by Block-Max MaxScore.

The index is a table of inverted lists, one row per shard of documents and term.  A list is packed in blocks;
each block also has its largest term frequency and its shortest document.  These bound every score in the
block whatever the statistics of the collection are, so shards can be added without building others anew.

In a shard, a query's lists are taken from the highest bound on.  Once all lists that are left could not lift
a new document to the k-th best score, only the documents found so far stay candidates.  In the remaining,
non-essential lists, block bounds reject most candidates, and only blocks that may still matter are unpacked.
The best documents of all shards are then merged.
"""
from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlog.llm.words import ALPHANUMERIC, split_words, text_slices
from fleetlog.session import materialize
from fleetlog.sources.tables import read_table

#: Pairs of term and document in one shard, on average a bit more.
PAIRS_PER_SHARD = 2_000_000
BLOCK = 128
#: Terms of the queries that run over the index at once, which bounds what is sent to workers; more are taken in turn.
TERMS_AT_ONCE = 1_000_000
TOP = 10

#: A document of average length counts as 100; this share of that grows with its length.
LENGTH_SHARE = 75

#: The row without a term lists the shard's documents: their ids in ``docs``, their lengths in ``counts``.
INDEX = ("shard long, term long, documents long, occurrences long, most long, shortest long, docs binary, counts binary, "
         "blocks binary")


def _packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """One binary cell per list of values below 2**32, each list in as many bytes a value as its largest needs."""
    n = np.diff(np.append(first, len(values)))
    most = np.maximum.reduceat(values, first)
    width = np.select([most < 1 << 8, most < 1 << 16], [1, 2], 4)
    ends = np.cumsum(n * width)
    wide = np.repeat(width, n)
    at = np.repeat(ends - n * width - first * width, n) + np.arange(len(values)) * wide
    out = np.zeros(ends[-1], np.uint8)
    for k in range(int(width.max())):
        here = wide > k
        out[at[here] + k] = values[here] >> 8 * k & 0xFF
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(out)])


def _unpacked(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(raw, {1: np.uint8, 2: np.uint16, 4: np.uint32}[len(raw) // n])


def count_pairs(terms: np.ndarray, docs: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Each term with each document once, by term and document, and how often; ``docs`` ascend."""
    order = np.argsort(terms, kind="stable")
    terms, docs = terms[order], docs[order]
    new = np.flatnonzero(np.concatenate(([True], (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1])))) if len(terms) else order
    n = np.diff(np.append(new, len(terms))) if counts is None else np.add.reduceat(counts[order], new) if len(new) else counts
    return terms[new], docs[new], n


def shard_lists(shard: int, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, docs: np.ndarray,
                counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Index rows of one shard."""
    names = [field.split()[0] for field in INDEX.split(", ")]
    numbers = [[shard], [None], [int((lengths > 0).sum())], [int(lengths.sum())], [0], [0]]
    yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in numbers),
                                      *(pa.array([c], pa.binary()) for c in (ids.tobytes(), lengths.tobytes(), b""))], names)
    if not len(terms):
        return
    first = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1])))
    n = np.diff(np.append(first, len(terms)))
    gaps = np.diff(docs, prepend=0)
    gaps[first] = docs[first]
    blocks = [b""] * len(first)
    for k in np.flatnonzero(n > BLOCK).tolist():
        own = slice(first[k], first[k] + n[k])
        starts = np.arange(0, n[k], BLOCK)
        last = docs[own][np.append(starts[1:], n[k]) - 1]
        blocks[k] = np.concatenate((last, np.maximum.reduceat(counts[own], starts),
                                    np.minimum.reduceat(lengths[docs[own]], starts))).astype(np.int64).tobytes()
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(first), shard)), pa.array(terms[first].view(np.int64)), pa.array(n), pa.array(np.add.reduceat(counts, first)),
         pa.array(np.maximum.reduceat(counts, first)), pa.array(np.minimum.reduceat(lengths[docs], first)),
         _packed(gaps, first), _packed(counts, first), pa.array(blocks, pa.binary())], names)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", pairs_per_shard: int = PAIRS_PER_SHARD) -> DataFrame:
    """Inverted lists of whole texts, with the columns of ``INDEX``.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z as a-z.  Null and
    empty texts have none.  Repeated rows are documents of their own; other columns are ignored.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        held: list[tuple[np.ndarray, ...]] = []
        ids, lengths, n_docs, pairs = [], [], 0, 0

        def lists() -> Iterator[pa.RecordBatch]:
            terms, docs, counts = (np.concatenate(part) for part in zip(*held, strict=True))
            return shard_lists(shard, np.concatenate(ids), np.concatenate(lengths), *count_pairs(terms, docs, counts))

        for batch in batches:
            numbers = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                words = split_words(data, offsets, ALPHANUMERIC)
                held.append(count_pairs(words.hash, n_docs + words.text_of_word()))
                ids.append(numbers[lo:hi])
                lengths.append(np.diff(words.first))
                n_docs, pairs = n_docs + hi - lo, pairs + len(held[-1][0])
                if pairs >= pairs_per_shard:
                    yield from lists()
                    shard, held, ids, lengths, n_docs, pairs = shard + 1, [], [], [], 0, 0
        if n_docs:
            yield from lists()

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(index, INDEX)


#: Stands for a missing document id in the index.
NO_ID = -(1 << 63)


class Statistics(NamedTuple):
    """Documents with any term, and all their terms."""

    documents: int
    occurrences: int

    def weight(self, holding: int) -> int:
        """Weight of a term that so many documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))

    def impact(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds to a document's score; grows with its count, shrinks with the length."""
        relative = 100 - LENGTH_SHARE + LENGTH_SHARE * length * self.documents // self.occurrences
        return 1_000_000_000 * count // (1000 * count + 8 * relative)


class InvertedList:
    """One term's documents in a shard, unpacked where needed."""

    def __init__(self, row: dict, lengths: np.ndarray, statistics: Statistics):
        self.n, self.lengths, self.statistics = row["documents"], lengths, statistics
        self.gaps, self.counts = _unpacked(row["docs"], self.n), _unpacked(row["counts"], self.n)
        self.bound = int(statistics.impact(np.int64(row["most"]), np.int64(row["shortest"])))
        self.last, most, shortest = np.frombuffer(row["blocks"], np.int64).reshape(3, -1)
        self.block_bounds = statistics.impact(most, shortest)
        self._whole: tuple[np.ndarray, np.ndarray] | None = None

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        """All documents and impacts; kept, as other queries often need them too."""
        if self._whole is None:
            docs = np.cumsum(self.gaps, dtype=np.int64)
            self._whole = docs, self.statistics.impact(self.counts.astype(np.int64), self.lengths[docs])
        return self._whole

    def bounds(self, docs: np.ndarray) -> np.ndarray:
        """The most that the list can add to each document, by the block where it would be."""
        if not len(self.last):
            return np.full(len(docs), self.bound)
        return np.append(self.block_bounds, 0)[np.searchsorted(self.last, docs)]

    def impacts(self, docs: np.ndarray) -> np.ndarray:
        """What the list adds to each of these ascending documents."""
        if self._whole is not None or not len(self.last):
            have, impacts = self.whole()
        else:
            block = np.unique(np.searchsorted(self.last, docs))
            block = block[block < len(self.last)]
            at = np.minimum(block[:, None] * BLOCK + np.arange(BLOCK), self.n - 1)
            before = np.where(block > 0, self.last[block - 1], 0)
            have = (before[:, None] + np.cumsum(self.gaps[at], axis=1, dtype=np.int64)).ravel()
            impacts = None
        if not len(have):
            return np.zeros(len(docs), np.int64)
        place = np.minimum(np.searchsorted(have, docs), len(have) - 1)
        hit = have[place] == docs
        if impacts is not None:
            return np.where(hit, impacts[place], 0)
        return np.where(hit, self.statistics.impact(self.counts[at.ravel()[place]].astype(np.int64), self.lengths[docs]), 0)


def best_documents(lists: list[tuple[int, InvertedList]], ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of a shard's best documents for one query, given as its (weight, list) pairs."""
    lists = sorted(lists, key=lambda x: -x[0] * x[1].bound)
    rest = np.append(np.cumsum([w * x.bound for w, x in lists][::-1])[::-1], 0)  # the most that lists from each on can add
    scores, least, essential = np.zeros(len(ids), np.int64), 1, 0

    def kth_best(values: np.ndarray) -> int:
        return int(np.partition(values, len(values) - top)[len(values) - top]) if len(values) >= top else 0

    while essential < len(lists) and rest[essential] >= least:
        weight, found = lists[essential]
        docs, impacts = found.whole()
        scores[docs] += weight * impacts
        least, essential = max(least, kth_best(scores)), essential + 1
    docs = np.flatnonzero(scores + rest[essential] >= least)
    held = scores[docs]
    for k in range(essential, len(lists)):
        weight, found = lists[k]
        open_to = held + weight * found.bounds(docs) + rest[k + 1] >= least
        docs, held = docs[open_to], held[open_to]
        held = held + weight * found.impacts(docs)
        least = max(least, kth_best(held))
    good = held >= least
    docs, held = ids[docs[good]], held[good]
    order = np.lexsort((docs, -held))[:top]
    return docs[order], held[order]


def query_terms(queries: DataFrame, text_col: str) -> DataFrame:
    """The distinct terms of every query and how often it has each, next to its other columns."""
    at = queries.columns.index(text_col)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = [], []
            for _, _, data, offsets in text_slices(batch.column(at)):
                words = split_words(data, offsets, ALPHANUMERIC)
                for own in np.split(words.hash.view(np.int64), words.first[1:-1]):
                    found = np.unique(own, return_counts=True)
                    terms.append(found[0].tolist())
                    counts.append(found[1].tolist())
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(1 - at), pa.array(terms, kind), pa.array(counts, kind)], ["id", "terms", "counts"])

    other = queries.schema[1 - at]
    return queries.mapInArrow(read, f"id {other.dataType.simpleString()}, terms array<long>, counts array<long>")


def in_blocks(queries: Iterator, most_terms: int) -> Iterator[list]:
    """Queries in turn, in lists that end with the query that reaches ``most_terms``."""
    block, terms = [], 0
    for query in queries:
        block.append(query)
        terms += len(query.terms)
        if terms >= most_terms:
            yield block
            block, terms = [], 0
    if block:
        yield block


def search(index: DataFrame, queries: DataFrame, id_col: str = "item_id", text_col: str = "text", top: int = TOP,
           terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for every query, against a stored index.

    A document's score sums, over the query's terms with repeats, the term's weight (by how few documents hold
    it) times its impact in the document.  Returns ``id_col``, ``rank`` from 1, ``doc_id`` and ``score``; equal
    scores are ranked by ascending id, a missing id first.  Every row of ``queries`` is a query, also if its id
    is missing or repeated; null or unknown texts find nothing.
    """
    spark = index.sparkSession
    total = index.where("term is null").agg(F.sum("documents"), F.sum("occurrences")).first()
    statistics = Statistics(total[0] or 0, total[1] or 0)
    asked = query_terms(queries.select(id_col, text_col), text_col)
    found = [_search(index, block, statistics, top).join(
                 F.broadcast(spark.createDataFrame([(n, r.id) for n, r in enumerate(block)],
                                                   f"query int, {id_col} {queries.schema[id_col].dataType.simpleString()}")), "query")
             for block in in_blocks(asked.toLocalIterator(), terms_at_once)]
    if not found:
        found = [_search(index, [], statistics, top).join(queries.select(id_col).limit(0))]
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result.select(id_col, "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def _search(index: DataFrame, queries: list, statistics: Statistics, top: int) -> DataFrame:
    """Query number, rank, document and score for one block of queries."""
    spark = index.sparkSession
    terms = spark.createDataFrame([(t,) for t in {t for q in queries for t in q.terms}], "term long")
    lists = materialize(index.join(F.broadcast(terms), "term", "left_semi").unionByName(index.where("term is null")), "query-lists")
    holding = dict(lists.where("term is not null").groupBy("term").agg(F.sum("documents")).collect())  # terms of the queries only
    weights = {t: statistics.weight(n) for t, n in holding.items()}
    shared = spark.sparkContext.broadcast(
        [[(t, n * weights[t]) for t, n in zip(q.terms, q.counts, strict=True) if weights.get(t)] for q in queries])

    def rank(table: pa.Table) -> pa.Table:
        rows = {r["term"]: r for r in table.to_pylist()}
        documents = rows.pop(None)
        ids, lengths = (np.frombuffer(documents[c], np.int64) for c in ("docs", "counts"))
        lists = {t: InvertedList(r, lengths, statistics) for t, r in rows.items()}
        out = []
        for number, weighted in enumerate(shared.value):
            docs, scores = best_documents([(w, lists[t]) for t, w in weighted if t in lists], ids, top)
            out.append((np.full(len(docs), number, np.int32), docs, scores))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int32), *np.zeros((2, 0), np.int64)]
        return pa.table(columns, ["query", "doc_id", "score"])

    best = lists.groupBy("shard").applyInArrow(rank, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return materialize(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top), "best-documents")


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = materialize(build_index(read_table(spark, root, "documents")), "inverted-lists")
    return search(index, read_table(spark, root, "benchmark"))
