"""Finding benchmark text in training documents with an FM-index per shard of documents.

Every shard of documents is indexed once: the suffixes of its word sequence are sorted, and a wavelet
matrix over the Burrows-Wheeler transform answers how often a word stands before a range of suffixes.
Each phrase of the benchmark is then searched from its last word to its first, its occurrences are
located from sampled suffix positions, and the words they cover are merged into removal spans.

Words that no benchmark phrase has cannot be part of an occurrence, so only stretches of benchmark words
as long as the shortest phrase enter the index.
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.numbering import merge_passes
from fleetlog.llm.words import ALPHANUMERIC, split_words, text_slices
from fleetlog.sources.tables import read_table

PHRASE_WORDS = 10
#: Text indexed as one shard, and benchmark text searched in one pass over the documents.
SHARD_BYTES = 8 << 20
BENCHMARK_BYTES = 16 << 20
#: Every so many suffixes of the text keep their position.
SAMPLING = 8


class WaveletMatrix:
    """Ranks over a sequence of numbers, one level per bit."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            counts = np.zeros(len(values) + 1, np.int32)
            np.cumsum(ones, out=counts[1:])
            self.levels.append((bit, counts, len(values) - int(counts[-1])))
            values = np.concatenate((values[~ones], values[ones]))

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each value occurs before each place."""
        start = np.zeros_like(end)
        for bit, ones, zeros in self.levels:
            up = (value >> bit & 1).astype(bool)
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Start of every suffix, in order, by prefix doubling."""
    _, rank = np.unique(text, return_inverse=True)
    n, step = len(text), 1
    while True:
        key = rank.astype(np.int64) * (n + 1)
        key[: n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        rank = np.empty(n, np.int64)
        rank[order] = new
        step *= 2
        if new[-1] == n - 1 or step >= n:
            return order


class FMIndex:
    """Full-text index of a sequence of numbers from 0 to ``largest``."""

    def __init__(self, text: np.ndarray, largest: int):
        text = np.append(text + 1, 0)  # the end sorts first
        suffixes = sort_suffixes(text)
        self.transform = text[suffixes - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=largest + 2))))
        self.matrix = WaveletMatrix(self.transform, int(largest + 1).bit_length())
        self.sampled = suffixes % SAMPLING == 0
        self.sample = np.cumsum(self.sampled) - 1
        self.positions = suffixes[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each phrase (rows, padded on the right)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.transform))
        for step in range(1, int(lengths.max(initial=0)) + 1):
            alive = np.flatnonzero((lengths >= step) & (low < high))
            word = phrases[alive, lengths[alive] - step] + 1
            low[alive] = self.before[word] + self.matrix.rank(word, low[alive])
            high[alive] = self.before[word] + self.matrix.rank(word, high[alive])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix, stepping back to the nearest sampled one."""
        out, alive, steps, at = np.empty(len(rows), np.int64), np.arange(len(rows)), 0, rows.copy()
        while len(alive):
            done = self.sampled[at]
            out[alive[done]] = self.positions[self.sample[at[done]]] + steps
            alive, at = alive[~done], at[~done]
            word = self.transform[at]
            at = self.before[word] + self.matrix.rank(word, at)
            steps += 1
        return out


class Phrases(NamedTuple):
    """Distinct phrases as rows of word numbers from 1, and the items that have each."""

    vocabulary: np.ndarray  # word hashes, ascending
    words: np.ndarray
    lengths: np.ndarray
    first_item: np.ndarray
    items: np.ndarray


def phrases_of(texts: list[str | None], n: int = PHRASE_WORDS) -> Phrases:
    """All runs of ``n`` words of the texts; a shorter text is one phrase, an empty one none."""
    rows: dict[tuple, list[int]] = {}
    for lo, _, data, offsets in text_slices(pa.array(texts, pa.string()), BENCHMARK_BYTES * 2):
        words = split_words(data, offsets, ALPHANUMERIC)
        hashes = words.hash.tolist()
        for item, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            for start in range(a, max(a + 1, b - n + 1)) if b > a else ():
                rows.setdefault(tuple(hashes[start : min(start + n, b)]), []).append(lo + item)
    vocabulary = np.unique(np.array([w for row in rows for w in row], np.uint64))
    lengths = np.array([len(row) for row in rows], np.int64)
    words = np.zeros((len(rows), n), np.int64)
    for k, row in enumerate(rows):
        words[k, : len(row)] = np.searchsorted(vocabulary, np.array(row, np.uint64)) + 1
    items = [sorted(set(x)) for x in rows.values()]
    return Phrases(vocabulary, words, lengths, np.cumsum([0, *map(len, items)]),
                   np.array([i for x in items for i in x], np.int64))


def expand(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, and which range each comes from."""
    n = end - start
    which = np.repeat(np.arange(len(n)), n)
    return np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + start[which], which


def find_phrases(data: np.ndarray, offsets: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, which of all words are covered by a phrase, and pairs of text and item found."""
    words = split_words(data, offsets, ALPHANUMERIC)
    covered, none = np.zeros(len(words.hash), bool), np.zeros(0, np.int64)
    if not len(phrases.lengths) or not len(words.hash):
        return words.first, covered, none, none
    at = np.minimum(np.searchsorted(phrases.vocabulary, words.hash), len(phrases.vocabulary) - 1)
    number = np.where(phrases.vocabulary[at] == words.hash, at + 1, 0)
    # Stretches of benchmark words within one text, long enough for a phrase; a 0 ends each.
    breaks = np.unique(np.concatenate(([0], words.first[:-1], np.flatnonzero(number == 0), np.flatnonzero(number == 0) + 1,
                                       [len(number)])))
    breaks = breaks[breaks <= len(number)]
    start, end = breaks[:-1], breaks[1:]
    long = (end - start >= phrases.lengths.min()) & (number[np.minimum(start, len(number) - 1)] > 0)
    start, end = start[long], end[long]
    if not len(start):
        return words.first, covered, none, none
    place, _ = expand(start, end + 1)
    text = number[np.minimum(place, len(number) - 1)]
    text[np.cumsum(end - start + 1) - 1] = 0
    index = FMIndex(text, len(phrases.vocabulary))
    low, high = index.search(phrases.words, phrases.lengths)
    rows, phrase = expand(low, high)
    begin = place[index.locate(rows)]
    edges = np.zeros(len(number) + 1, np.int64)
    np.add.at(edges, begin, 1)
    np.add.at(edges, begin + phrases.lengths[phrase], -1)
    covered = np.cumsum(edges[:-1]) > 0
    document = np.searchsorted(words.first, begin, "right") - 1
    k, hit = expand(phrases.first_item[phrase], phrases.first_item[phrase + 1])
    found = np.unique(np.stack([document[hit], phrases.items[k]]), axis=1)
    return words.first, covered, found[0], found[1]


FOUND = "id long, text_hash long, n_words long, spans array<array<long>>, items array<string>"


def search_block(docs: DataFrame, items: list[tuple[str, str | None]]) -> DataFrame:
    """Spans of benchmark words and the items found, for every document."""
    names = np.array([i for i, _ in items], object)
    shared = docs.sparkSession.sparkContext.broadcast((names, phrases_of([t for _, t in items])))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, phrases = shared.value
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1), SHARD_BYTES):
                first, covered, document, item = find_phrases(data, offsets, phrases)
                change = np.diff(np.concatenate(([0], covered.astype(np.int8), [0])))
                start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
                spans: list[list[list[int]]] = [[] for _ in range(hi - lo)]
                for a, b in zip(start.tolist(), end.tolist(), strict=True):  # may run on into the next texts
                    row = int(np.searchsorted(first, a, "right")) - 1
                    while a < b:
                        stop = min(b, int(first[row + 1]))
                        if a < stop:
                            spans[row].append([a - int(first[row]), stop - int(first[row])])
                        a, row = stop, row + 1
                found: list[list[str]] = [[] for _ in range(hi - lo)]
                for row, k in zip(document.tolist(), item.tolist(), strict=True):
                    found[row].append(names[k])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), batch.column(2).slice(lo, hi - lo), pa.array(np.diff(first), pa.int64()),
                     pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(found, pa.list_(pa.string()))],
                    ["id", "text_hash", "n_words", "spans", "items"])

    return docs.mapInArrow(find, FOUND)


def merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places in ``spans`` as spans that neither overlap nor touch."""
    for batch in batches:
        merged = []
        for spans in batch.column("spans").to_pylist():
            out: list[list[int]] = []
            for start, end in sorted(spans):
                if out and start <= out[-1][1]:
                    out[-1][1] = max(out[-1][1], end)
                else:
                    out.append([start, end])
            merged.append(out)
        at = batch.schema.get_field_index("spans")
        yield batch.set_column(at, "spans", pa.array(merged, pa.list_(pa.list_(pa.int64()))))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       block_bytes: int = BENCHMARK_BYTES) -> DataFrame:
    """Benchmark phrases in whole documents: ``id_col``, ``n_words``, ``spans`` and ``items``.

    ``spans`` are ranges of word places covered by any 10-word phrase of an item, or by a whole shorter
    item; ``items`` are the distinct ids, as text, of the items with such phrases, in text order.  Null
    texts and items without words hold nothing; an item without an id counts for the spans only.  The
    benchmark is searched in blocks of bounded size, one pass over the documents each.  Rows are searched one
    by one, also where ids are missing or repeated.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("words"))
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = -(-max(1, size) // block_bytes)
    found = [search_block(texts, [tuple(r) for r in items.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == b).collect()])
             for b in range(blocks)]
    whole = merge_passes(found, ["id", "text_hash"], {
        "n_words": F.max("n_words"), "spans": F.flatten(F.collect_list("spans")), "items": F.flatten(F.collect_list("items"))})
    if blocks > 1:
        whole = whole.mapInArrow(merge_spans, FOUND)
    known = F.array_sort(F.array_distinct(F.filter("items", lambda x: x.isNotNull())))
    return whole.select(F.col("id").alias(id_col), "n_words", "spans", known.alias("items"))


def remove_spans(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the words in ``spans`` cut out of their texts; all else stays as it is."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            for row, spans in enumerate(batch.column("_spans").to_pylist()):
                if spans:
                    raw = texts[row].encode()
                    words = split_words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), ALPHANUMERIC)
                    edges = [0, *(x for a, b in spans for x in (int(words.start[a]), int(words.end[b - 1]))), len(raw)]
                    texts[row] = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
            at = batch.schema.get_field_index(text_col)
            yield batch.set_column(at, text_col, pa.array(texts, pa.string())).drop_columns(["_spans"])

    spans = found.where(F.size("spans") > 0).select(id_col, F.col("spans").alias("_spans"))
    return docs.join(spans, id_col, "left").select(*docs.columns, "_spans").mapInArrow(cut, docs.schema)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much benchmark text every document holds, and of which items."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
