"""Language-model scores of documents from a log-frequency Bloom filter.

All words and word pairs of the training texts are counted.  A count is quantised to a logarithmic level,
and an n-gram of level L is stored in a Bloom filter L times, each time with the next number added to it;
probing with 1, 2, 3 ... until a probe fails gives the level back.  A word's probability after another is
the pair's count smoothed with the word's own frequency:

    (count(previous, word) + strength * frequency(word)) / (count(previous) + strength)

Stored counts are rounded down and the previous word's own count is exact, so the probabilities of all words
after any word add up to 1 at most.

Its logarithm is a sum of one term that needs counts of the word and of pairs ending in it, and one that
needs the count of the previous word.  So the model is cut by word into segments of bounded size: each is
broadcast in turn, every document adds up the terms of the segment's words, and the sums over all
segments are the scores.  More text means more segments, not larger ones.
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.numbering import merge_passes
from fleetlog.llm.repeats import in_buckets, number_of_buckets
from fleetlog.llm.words import mix, split_words, text_slices
from fleetlog.session import materialize
from fleetlog.sources.tables import read_table

#: Largest part of the model that a worker holds.
SEGMENT_BYTES = 96 << 20
STRENGTH = 50.0
BITS_PER_ENTRY = 12
PROBES = 4
#: The end of every text, counted as a word.
END = np.uint64(0x0E0D0C0B0A090807)

_PAIR = np.uint64(0x9FB21C651E98DF25)
_STEP = 0xA0761D6478BD642F


def levels_of(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, and one more for each doubling."""
    return 1 + np.floor(np.log2(counts) + 1e-9).astype(np.int64)


def count_of(levels: np.ndarray) -> np.ndarray:
    """The lowest count of each level, so that stored counts never add up to more than there were."""
    return np.where(levels > 0, 2.0 ** (levels - 1), 0)


def _cells(grams: np.ndarray, level: int, size: np.ndarray | np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Where an n-gram's entry for a level is in a filter of ``size`` 64-bit cells, and its bits in the cell."""
    key = mix(grams + np.uint64(level * _STEP % (1 << 64)))
    bits = np.zeros(len(grams), np.uint64)
    for probe in range(PROBES):
        bits |= np.uint64(1) << (key >> np.uint64(6 * probe) & np.uint64(63))
    return (key >> np.uint64(32)) * size >> np.uint64(32), bits


def build_filter(words: np.ndarray, word_levels: np.ndarray, pairs: np.ndarray, pair_levels: np.ndarray) -> np.ndarray:
    """Cells of a log-frequency filter of all words and pairs."""
    entries = int(word_levels.sum() + pair_levels.sum())
    cells = np.zeros(entries * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for grams, levels in ((words, word_levels), (pairs, pair_levels)):
        for level in range(1, int(levels.max(initial=0)) + 1):
            np.bitwise_or.at(cells, *_cells(grams[levels >= level], level, np.uint64(len(cells))))
    return cells


def token_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, every text's words followed by its end, and where each text's tokens start."""
    words = split_words(data, offsets)
    tokens = np.insert(words.hash, words.first[1:], END)
    return tokens, words.first + np.arange(len(words.first))


def pairs(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before; a text's first token follows an end."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = END
    return mix(before * _PAIR + tokens)


class Bucket(NamedTuple):
    """Counts of the words whose hashes fall in one range, and a filter of their and their pairs' levels."""

    words: np.ndarray
    counts: np.ndarray
    cells: np.ndarray


def count_tokens(texts: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket of words: packed word hashes, counts and filter."""
    kinds = ["words", "word_counts", "pairs", "pair_counts"]

    def summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        keys = keys[order]
        at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
        if counts is None:
            return keys[at], np.diff(np.append(at, len(keys)))
        return keys[at], np.add.reduceat(counts[order], at) if len(at) else counts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0), 6 << 20):
                tokens, first = token_stream(data, offsets)
                both = pairs(tokens, first)
                order = np.argsort(tokens)
                cuts = np.searchsorted(in_buckets(tokens[order], buckets), np.arange(1, buckets))
                columns: list[list[bytes]] = [[], [], [], []]
                for part in np.split(order, cuts):
                    for k, values in enumerate((tokens[part], both[part])):
                        keys, n = summed(values)
                        columns[2 * k].append(keys.tobytes())
                        columns[2 * k + 1].append(n.astype(np.uint32).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(buckets), pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["bucket", *kinds])

    def merge(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

        words, counts = summed(joined("words", np.uint64), joined("word_counts", np.uint32).astype(np.int64))
        both, n = summed(joined("pairs", np.uint64), joined("pair_counts", np.uint32).astype(np.int64))
        cells = build_filter(words, levels_of(counts), both, levels_of(n))
        return pa.table({"bucket": table.column("bucket")[:1], "tokens": pa.array([counts.sum()], pa.int64()),
                         "distinct": pa.array([len(words)], pa.int64()), "words": [words.tobytes()],
                         "counts": [counts.astype(np.int64).tobytes()], "cells": [cells.tobytes()]})

    return (texts.mapInArrow(count, "bucket int, words binary, word_counts binary, pairs binary, pair_counts binary")
            .groupBy("bucket")
            .applyInArrow(merge, "bucket int, tokens long, distinct long, words binary, counts binary, cells binary"))


class Segment:
    """The buckets from ``lowest`` on, with what scoring needs to know of the whole corpus."""

    def __init__(self, buckets: list[Bucket], lowest: int, of: int, tokens: int, distinct: int):
        self.lowest, self.of, self.tokens, self.distinct = lowest, of, tokens, distinct
        self.words, self.counts, self.cells = (np.concatenate(part) for part in zip(*buckets, strict=True))
        if self.counts.max(initial=0) < 1 << 32:
            self.counts = self.counts.astype(np.uint32)
        self.size = np.array([len(b.cells) for b in buckets], np.uint64)
        self.begin = np.cumsum(self.size) - self.size

    def levels(self, grams: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """Quantised count of each n-gram, found by probing level after level until one is missing."""
        out, alive, level = np.zeros(len(grams), np.int64), np.arange(len(grams)), 1
        while len(alive) and level < 64:
            at, bits = _cells(grams[alive], level, self.size[bucket[alive]])
            alive = alive[self.cells[at + self.begin[bucket[alive]]] & bits == bits]
            out[alive] = level
            level += 1
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Tokens, known tokens, base score and model score that this segment adds to each text."""
        tokens, first = token_stream(data, offsets)
        both = pairs(tokens, first)
        bucket = in_buckets(tokens, self.of) - self.lowest
        mine = np.flatnonzero((bucket >= 0) & (bucket < len(self.size)))
        words, which = np.unique(tokens[mine], return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, words), max(0, len(self.words) - 1))
        exact = np.where(self.words[at] == words, self.counts[at], 0) if len(self.words) else np.zeros(len(words))
        base = np.log10((exact + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))
        stored = count_of(self.levels(words, in_buckets(words, self.of) - self.lowest))
        frequency = (stored + 0.1) / (self.tokens + 0.1 * (self.distinct + 1))
        pair = np.minimum(count_of(self.levels(both[mine], bucket[mine])), stored[which])
        as_previous = np.log10(exact + STRENGTH)
        # Every token is also followed once: the end by the text's first word.
        terms = np.log10(pair + STRENGTH * frequency[which]) - as_previous[which]
        text = np.searchsorted(first, mine, "right") - 1
        n = len(offsets) - 1
        return [np.bincount(text, minlength=n), np.bincount(text, (exact > 0)[which], n).astype(np.int64),
                *(np.bincount(text, v, n).astype(np.float64) for v in (base[which], terms))]


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Scores whole texts by the words and pairs of the ``training`` texts.

    Returns ``id_col``, ``n_tokens`` (words and the end), ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by word frequency alone) and ``score`` (by the model).  Null texts
    count as empty: a single end.  Rows are scored one by one, also where ids are missing or repeated; other
    columns are ignored.  Without training texts every token is unknown.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    learned = training.select(F.col(text_col))
    buckets = number_of_buckets(learned)
    model = materialize(count_tokens(learned, buckets), "word-counts")
    parts = (model.select("bucket", "tokens", "distinct", (F.octet_length("words") * 1.5 + F.octet_length("cells")).alias("size"))
             .orderBy("bucket").collect())
    tokens, distinct = sum(p.tokens for p in parts), sum(p.distinct for p in parts)
    cuts, filled = [0], 0
    for p in parts:
        if filled and filled + p.size > segment_bytes:
            cuts.append(p.bucket)
            filled = 0
        filled += p.size
    sums = [score_segment(texts, model, low, high, buckets, tokens, distinct)
            for low, high in zip(cuts, [*cuts[1:], buckets], strict=True)]
    total = merge_passes(sums, ["id", "text_hash"], {c: F.sum(c) for c in ("n_tokens", "n_known", "base_score", "score")})
    return total.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                        "base_score", "score")


def load_segment(model: DataFrame, low: int, high: int, buckets: int, tokens: int, distinct: int) -> Segment:
    """The buckets ``low`` to ``high`` of the stored model, fetched part by part to spare memory."""
    none = Bucket(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(1, np.uint64))
    held = [none] * (high - low)
    for r in model.where(F.col("bucket").between(low, high - 1)).select("bucket", "words", "counts", "cells").toLocalIterator():
        held[r.bucket - low] = Bucket(np.frombuffer(r.words, np.uint64), np.frombuffer(r.counts, np.int64),
                                      np.frombuffer(r.cells, np.uint64))
    return Segment(held, low, buckets, tokens, distinct)


def score_segment(texts: DataFrame, model: DataFrame, low: int, high: int, buckets: int, tokens: int,
                  distinct: int) -> DataFrame:
    """What the words of buckets ``low`` to ``high`` add to every text's sums."""
    shared = texts.sparkSession.sparkContext.broadcast(load_segment(model, low, high, buckets, tokens, distinct))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                n, known, base, terms = shared.value.score(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), batch.column(2).slice(lo, hi - lo), pa.array(n, pa.int64()),
                     pa.array(known, pa.int64()), pa.array(base), pa.array(terms)],
                    ["id", "text_hash", "n_tokens", "n_known", "base_score", "score"])

    return texts.mapInArrow(score, "id long, text_hash long, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document by a model of nine tenths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    found = score_texts(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
