"""Packing tokenised documents into training sequences of fixed capacity with little padding.

Documents are cut into full-capacity pieces and one remainder.  The histogram of piece lengths, which
has one bin per length whatever the corpus, is packed shortest-pack-first: lengths are placed longest
first, each into the packing patterns with the most room left, updating how often each pattern occurs.
Patterns are joined back to the pieces by each piece's rank among those of its length.
"""
from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.numbering import number_rows
from fleetlog.llm.words import byte_ranges_hash, text_slices
from fleetlog.session import materialize
from fleetlog.sources.tables import read_table

CAPACITY = 1024
END_ID = 0
VOCABULARY = "byte_bpe_50k.json"
#: How byte-level tokenizers split text before merging; their files only name the rule.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text tokenised at once, and distinct words a task remembers before it starts afresh.
SLICE_BYTES = 6 << 20
WORDS_KEPT = 600_000


def _bytes_of_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself if visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _encoding(path: str):
    """The byte-level tokenizer in a file of the tokenizers library.  Ids must be in the order of its merges."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    letters, vocabulary = _bytes_of_letters(), tokenizer["model"]["vocab"]
    made = [vocabulary[merge.replace(" ", "") if isinstance(merge, str) else "".join(merge)] for merge in tokenizer["model"]["merges"]]
    if tokenizer["pre_tokenizer"]["type"] != "ByteLevel" or made != sorted(made):
        raise ValueError(f"{path} has no byte-level vocabulary in the order of its merges")
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class WordTokens:
    """Token ids of texts, merging bytes once per distinct word.

    The split pattern never joins what a single white-space character separates, so a text's ids are
    those of its parts cut before such characters, and equal parts have equal ids.  White space at the end
    of a text, or before a special token, stays in one part, as it is split differently there.
    """

    _SPACE = np.zeros(256, bool)
    _SPACE[[0x20, *range(0x09, 0x0E)]] = True

    def __init__(self, path: str):
        self.encoding = _encoding(path)
        # Bytes that may follow a cut's white space: not ASCII white space, nor the first byte of any other white
        # space or of a special token.
        self.opens = ~self._SPACE
        self.opens[[0xC2, 0xE1, 0xE2, 0xE3, *(token.encode()[0] for token in self.encoding.special_tokens_set)]] = False
        tokens = self.encoding.decode_tokens_bytes(range(self.encoding.n_vocab))
        self.bytes_of_id = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)  # hashes, ascending, and for each its place in `ids` and how many
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: np.ndarray, raw: bytes, start: np.ndarray, end: np.ndarray) -> None:
        """Tokenises new words, given in ascending order of their hashes.

        Words that open with a single white-space character are tokenised as one text, which splits exactly
        between them.  Other white space would join with that at the end of the word before.
        """
        data = np.frombuffer(raw, np.uint8)
        opens = (end - start > 1) & self._SPACE[data[start]] & self.opens[data[np.minimum(start + 1, len(data) - 1)]]
        order = np.argsort(~opens, kind="stable")
        parts = [raw[a:b] for a, b in zip(start[order].tolist(), end[order].tolist(), strict=True)]
        joined = int(opens.sum())
        found = [self.encoding.encode_to_numpy(part.decode(), allowed_special="all")
                 for part in (b"".join(parts[:joined]), *parts[joined:])]
        ids = np.concatenate(found)
        edges = np.concatenate(([0], np.cumsum(self.bytes_of_id[ids])))
        lengths = (end - start)[order]
        begin = np.searchsorted(edges, np.concatenate(([0], np.cumsum(lengths))))
        size = np.diff(begin)
        back = np.argsort(order)
        at = np.searchsorted(self.words, words)
        self.begin = np.insert(self.begin, at, begin[:-1][back] + len(self.ids))
        self.size = np.insert(self.size, at, size[back])
        self.words = np.insert(self.words, at, words)
        self.ids = np.concatenate((self.ids, ids))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's ids start."""
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-2] = self._SPACE[data[1:-1]] & self.opens[data[2:]]
        cut[offsets[1:] - 1] = False  # what follows a text's last character is another text
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        start, end = edges[:-1], edges[1:]
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        words, first, which = np.unique(byte_ranges_hash(data, start, end), return_index=True, return_inverse=True)
        if len(self.words) > WORDS_KEPT:
            self._forget()
        new = ~np.isin(words, self.words, assume_unique=True)
        if new.any():
            self._learn(words[new], data.tobytes(), start[first[new]], end[first[new]])
        number = np.searchsorted(self.words, words)[which]
        n = self.size[number]
        ends = np.concatenate(([0], np.cumsum(n)))
        flat = self.ids[np.repeat(self.begin[number] - ends[:-1], n) + np.arange(ends[-1])]
        return flat, ends[np.searchsorted(start, offsets)]


def document_tokens(column: pa.Array, vocabulary: str) -> Iterator[tuple[int, np.ndarray]]:
    """Row and ids, with the end id, of every text of a column; null counts as empty."""
    tokens = WordTokens(vocabulary)
    for lo, hi, data, offsets in text_slices(column, SLICE_BYTES):
        ids, starts = tokens(data, offsets)
        for row in range(hi - lo):
            yield lo + row, np.append(ids[starts[row] : starts[row + 1]], np.uint32(END_ID))


PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Every document as pieces of ``capacity`` ids and a shorter last one."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows = []
            for row, tokens in document_tokens(batch.column(1), vocabulary):
                for start in range(0, len(tokens), capacity):
                    piece = tokens[start : start + capacity]
                    rows.append((ids[row], start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(tokens)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pieces, PIECES)


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Packing patterns (how often, lengths) that hold every length as often as ``histogram`` says."""
    by_room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    by_room[capacity] = []
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        for room in range(capacity, length - 1, -1):  # the shortest packs have the most room
            while left and by_room[room] and room < capacity:
                count, lengths = by_room[room].pop()
                used = min(count, left)
                if used < count:
                    by_room[room].append((count - used, lengths))
                by_room[room - length].append((used, [*lengths, length]))
                left -= used
            if not left:
                break
        if left:
            each = capacity // length  # new packs take as many of this length as fit
            if left >= each:
                by_room[capacity - each * length].append((left // each, [length] * each))
            if left % each:
                by_room[capacity - left % each * length].append((1, [length] * (left % each)))
    return [pattern for room in sorted(by_room) for pattern in by_room[room]]


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places every token of every document in a sequence of at most ``capacity`` ids.

    ``vocabulary`` is the path of a byte-level rank file on every worker (default: the one in the folder
    named by TOKENIZER_DIR).  Returns one row per piece: the document's id, ``start`` (ids of the document
    before the piece), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence.  A null or empty text is a single end id.  Repeated rows are packed one by one; other
    columns are ignored; an empty table gives an empty table.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = materialize(cut_pieces(docs, vocabulary, capacity, id_col, text_col), "packing-pieces")
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    taken: dict[int, int] = defaultdict(int)
    places, sequence = [], 0
    for count, lengths in pack_histogram(histogram, capacity):
        offset = 0
        for length in lengths:
            places.append((length, taken[length], taken[length] + count, sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    places = docs.sparkSession.createDataFrame(
        places, "length long, _from long, _to long, _sequence long, offset long")
    ranked = number_rows(pieces, ["length"], ["id", "start"], "_rank")
    return (ranked.join(F.broadcast(places), ["length"])
            .where((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
            .select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset"))


def packed_sequences(docs: DataFrame, packed: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The sequences themselves: ``sequence_id`` and the ids of its pieces in order."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(1).to_pylist()
            rows = [(p["sequence_id"], p["offset"], tokens[p["start"] : p["start"] + p["length"]].tolist())
                    for row, tokens in document_tokens(batch.column(0), vocabulary) for p in places[row]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind)
                 for k, kind in enumerate((pa.int64(), pa.int64(), pa.list_(pa.int64())))],
                ["sequence_id", "offset", "ids"])

    places = packed.groupBy(id_col).agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("_at"))
    return (docs.join(places, id_col).select(text_col, "_at")
            .mapInArrow(cut, "sequence_id long, offset long, ids array<long>")
            .groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("_pieces"))
            .select("sequence_id", F.flatten("_pieces.ids").alias("ids")))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
