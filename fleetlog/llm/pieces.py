"""SentencePiece encoding and decoding of whole texts with merge-type (BPE) vocabularies.

A text's characters are its first symbols.  An agenda holds every pair of neighbours whose joined text is a
piece of the vocabulary; the pair with the best score, and of equal ones the leftmost, is merged until none
is left.  No piece has white space after another character, so a text is cut before such white space and
each distinct part is merged once.  The agendas of many parts run in step as array operations; a part with
very many characters has a heap of its own.  Newly merged parts are compared with the sentencepiece library
batch by batch, and a difference ends the job.
"""
from __future__ import annotations

import codecs
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlog.llm.words import SLICE_BYTES, byte_ranges_hash, text_slices
from fleetlog.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
#: How the vocabulary writes a space.
SPACE = "▁"
#: Parts with more characters than this are merged with a heap.
LOCKSTEP_CHARS = 64
#: Parts compared with the library in one text.
PARTS_AT_ONCE = 64
#: Distinct parts that a worker remembers, from task to task, before it starts afresh (about 40 bytes each).
PARTS_KEPT = 2_000_000
#: Ids turned into text at once.
IDS_AT_ONCE = 1 << 18

_FOREIGN = 1 << 24  # symbols from here on are characters that no piece has
_UNUSABLE = ("the model must be of type BPE with byte pieces, identity normalisation, a space put before each text, "
             "and no unused or user-defined pieces")


codecs.register_error("each_byte", lambda error: ("\N{REPLACEMENT CHARACTER}" * (error.end - error.start), error.end))


class Vocabulary:
    """Pieces of a model, with every way to merge two symbols into one."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(self.library.serialized_model_proto())
        kinds, rules = model.SentencePiece, model.normalizer_spec
        usable = (model.trainer_spec.model_type == model.trainer_spec.BPE and model.trainer_spec.byte_fallback
                  and not rules.precompiled_charsmap and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
                  and rules.escape_whitespaces and not model.trainer_spec.treat_whitespace_as_suffix
                  and not any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces))
        if not usable:
            raise ValueError(_UNUSABLE)
        pieces = {p.piece.replace(SPACE, " "): i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        if any(" " in text.lstrip(" ") for text in pieces):
            raise ValueError("pieces with white space after other characters are not supported")
        self.byte_ids = np.array([i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE], np.uint32)
        #: What each id stands for in a decoded text.
        spelled = [bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else
                   model.trainer_spec.unk_surface.encode() if p.type == kinds.UNKNOWN else
                   b"" if p.type == kinds.CONTROL else p.piece.replace(SPACE, " ").encode() for p in model.pieces]
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_size = np.array([len(text) for text in spelled])
        self.spelled_at = np.cumsum(self.spelled_size) - self.spelled_size
        self.is_control, self.is_normal = (np.array([p.type == kind for p in model.pieces]) for kind in (kinds.CONTROL, kinds.NORMAL))
        self.size = len(model.pieces)

        symbols = dict(pieces)  # and characters that occur in pieces only
        for text in pieces:
            for char in text:
                symbols.setdefault(char, len(model.pieces) + len(symbols))
        chars = sorted((ord(c), i) for c, i in symbols.items() if len(c) == 1)
        self.chars, self.char_symbol = np.array(chars, np.int64).reshape(-1, 2).T
        self.spelling = {i: c for c, i in symbols.items() if i >= len(model.pieces)}
        scores = np.array([-p.score for p in model.pieces])
        rank = np.unique(scores, return_inverse=True)[1]  # 0 for the best score
        merges = sorted((symbols[t[:k]] << 32 | symbols[t[k:]], int(rank[i]), i) for t, i in pieces.items()
                        for k in range(1, len(t)) if t[:k] in symbols and t[k:] in symbols)
        self._store(*np.array(merges, np.int64).reshape(-1, 3).T)
        self.merge_of = {pair: (rank, i) for pair, rank, i in merges}  # the same for single lookups

    def _store(self, pairs: np.ndarray, rank: np.ndarray, merged: np.ndarray) -> None:
        """Puts all merges in a hash table with a few times as many slots, each in the next free one."""
        self.pairs = np.full(1 << (4 * len(pairs) | 1).bit_length(), -1)
        self.rank, self.merged = np.zeros((2, len(self.pairs)), np.int64)
        slots, left = self._slots(pairs), np.arange(len(pairs))
        while len(left):
            free = left[self.pairs[slots[left]] < 0]
            placed = free[np.unique(slots[free], return_index=True)[1]]
            at = slots[placed]
            self.pairs[at], self.rank[at], self.merged[at] = pairs[placed], rank[placed], merged[placed]
            left = np.setdiff1d(left, placed, assume_unique=True)
            slots[left] = slots[left] + 1 & len(self.pairs) - 1

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        spread = pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(65 - len(self.pairs).bit_length())).astype(np.int64)

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs can merge, and their slots."""
        slots, number, found = self._slots(pairs), np.arange(len(pairs)), []
        while len(number):
            there = self.pairs[slots]
            hit = there == pairs
            found.append((number[hit], slots[hit]))
            on = ~hit & (there >= 0)
            number, pairs, slots = number[on], pairs[on], slots[on] + 1 & len(self.pairs) - 1
        if len(found) < 2:
            return found[0] if found else (number, slots)
        number, slots = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.argsort(number, kind="stable")
        return number[order], slots[order]

    def symbols(self, text: str) -> np.ndarray:
        """A text's characters as symbols."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(self.chars, codes), len(self.chars) - 1)
        return np.where(self.chars[at] == codes, self.char_symbol[at], _FOREIGN + codes)

    def merge_in_step(self, symbols: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges each part's best pair, again and again; ``part`` numbers the parts in ascending order."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            left = np.flatnonzero(part[1:] == part[:-1])
            hit, at = self.find(symbols[left] << 32 | symbols[left + 1])
            left = left[hit]
            owner = part[left]
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))) if len(left) else left
            open_parts = np.zeros(int(part[-1]) + 1, bool)
            open_parts[owner] = True
            going = open_parts[part]
            done.append((part[~going], symbols[~going]))
            if not len(left):
                break
            # The best pair of each part: lowest rank, then leftmost.
            best = np.minimum.reduceat(self.rank[at] << 32 | np.arange(len(left)), first) & 0xFFFFFFFF
            symbols[left[best]] = self.merged[at[best]]
            going[left[best] + 1] = False
            symbols, part = symbols[going], part[going]
        parts, ids = (np.concatenate(c) for c in zip(*done, strict=True)) if done else (part, symbols)
        order = np.argsort(parts, kind="stable")
        return ids[order], parts[order]

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The same for one part, with a heap of pairs."""
        held: list[int | None] = symbols.tolist()
        before, after = list(range(-1, len(held) - 1)), [*range(1, len(held)), -1]
        agenda: list[tuple[int, int, int, int]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (found := self.merge_of.get(held[left] << 32 | held[right])):
                heapq.heappush(agenda, (found[0], left, held[left], held[right]))

        for k in range(len(held) - 1):
            propose(k, k + 1)
        while agenda:
            _, left, a, b = heapq.heappop(agenda)
            right = after[left]
            if held[left] != a or right < 0 or held[right] != b:
                continue  # one of the two was merged meanwhile
            held[left], held[right] = self.merge_of[a << 32 | b][1], None
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            propose(before[left], left)
            propose(left, after[left])
        return np.array([s for s in held if s is not None], np.int64)

    def with_bytes(self, ids: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replaces characters that are no piece by their bytes."""
        odd = np.flatnonzero(ids >= self.size)
        if not len(odd):
            return ids.astype(np.uint32), part
        raw = [(self.spelling.get(s) or chr(s - _FOREIGN)).encode() for s in ids[odd].tolist()]
        times = np.ones(len(ids), np.int64)
        times[odd] = [len(r) for r in raw]
        out = np.repeat(ids, times)
        out[np.repeat(ids >= self.size, times)] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return out.astype(np.uint32), np.repeat(part, times)

    def encode_parts(self, parts: str, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts with these numbers of characters, one after the other, and how many ids each has."""
        number, symbols = np.repeat(np.arange(len(lengths)), lengths), self.symbols(parts)
        short = lengths[number] <= LOCKSTEP_CHARS
        found = [self.merge_in_step(symbols[short], number[short])]
        ends = np.cumsum(lengths)
        for k in np.flatnonzero(lengths > LOCKSTEP_CHARS).tolist():
            ids = self.merge_long(symbols[ends[k] - lengths[k] : ends[k]])
            found.append((ids, np.full(len(ids), k)))
        ids, part = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.argsort(part, kind="stable")
        ids, part = self.with_bytes(ids[order], part[order])
        return ids, np.bincount(part, minlength=len(lengths))

    def spell(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        out = []
        for k in range(0, len(ids), IDS_AT_ONCE):
            part = ids[k : k + IDS_AT_ONCE]
            size = self.spelled_size[part]
            ends = np.cumsum(size)
            out.append(self.spelled[np.repeat(self.spelled_at[part] - ends + size, size) + np.arange(ends[-1])].tobytes())
        return b"".join(out)

    def check(self, parts: str, lengths: np.ndarray, ids: np.ndarray, size: np.ndarray) -> None:
        """Compares ids with the library's, for many parts joined to one text.

        Parts that end with a space would merge with the next, so a text ends after them.  The library itself
        puts a space before each text.
        """
        char_ends, id_ends = np.cumsum(lengths), np.cumsum(size)
        spaced = np.frombuffer(parts.encode("utf-32-le"), np.uint32)[char_ends - 1] == 0x20
        last = np.flatnonzero(spaced | (np.arange(len(lengths)) % PARTS_AT_ONCE == PARTS_AT_ONCE - 1))
        last = np.unique(np.append(last, len(lengths) - 1))
        edges = np.concatenate(([0], char_ends[last])).tolist()
        texts = [parts[a + 1 : b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        id_edges = np.concatenate(([0], id_ends[last])).tolist()
        for k, right in enumerate(self.library.encode(texts, num_threads=1)):
            # The library gives nothing for an empty text, which stands for a single space here.
            if texts[k] and ids[id_edges[k] : id_edges[k + 1]].tolist() != right:
                raise ValueError(f"encoding of {texts[k][:1000]!r} differs from the sentencepiece library")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class PartIds:
    """Ids of texts, merging each distinct part once."""

    def __init__(self, path: str):
        self.vocabulary = vocabulary(path)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, parts: str, lengths: np.ndarray) -> None:
        ids, size = self.vocabulary.encode_parts(parts, lengths)
        self.vocabulary.check(parts, lengths, ids, size)
        at = np.searchsorted(self.hashes, hashes)
        self.begin = np.insert(self.begin, at, np.cumsum(size) - size + len(self.ids))
        self.size, self.hashes = np.insert(self.size, at, size), np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate((self.ids, ids))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in ``data``, each opened by a space, and where each text's ids start."""
        opens = data == 0x20
        opens[1:] &= data[:-1] != 0x20
        opens[offsets[offsets < len(data)]] = True
        edges = np.append(np.flatnonzero(opens), len(data))
        found, sizes, lo = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)], 0
        while lo < len(edges) - 1:  # blocks of parts, so that a very long text takes little more than its ids
            hi = max(lo + 1, int(np.searchsorted(edges, edges[lo] + SLICE_BYTES, "right")) - 1)
            ids, size = self._encode(data[edges[lo] : edges[hi]], edges[lo : hi + 1] - edges[lo])
            found.append(ids)
            sizes.append(size)
            lo = hi
        return np.concatenate(found), np.cumsum(np.concatenate(sizes))[np.searchsorted(edges, offsets)]

    def _encode(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the parts between neighbouring edges, and how many each has."""
        start, end = edges[:-1], edges[1:]
        parts, first, which = np.unique(byte_ranges_hash(data, start, end), return_index=True, return_inverse=True)
        if len(self.hashes) > PARTS_KEPT:
            self._forget()
        new = np.flatnonzero(~np.isin(parts, self.hashes, assume_unique=True))
        if len(new):
            begin, size = start[first[new]], (end - start)[first[new]]
            ends = np.cumsum(size)
            raw = data[np.repeat(begin - ends + size, size) + np.arange(ends[-1])]
            chars = np.concatenate(([0], np.cumsum(raw & 0xC0 != 0x80)))  # all bytes but those that continue one
            self._learn(parts[new], raw.tobytes().decode(), np.diff(chars[ends], prepend=0))
        number = np.searchsorted(self.hashes, parts)[which]
        size = self.size[number]
        ends = np.cumsum(size)
        return self.ids[np.repeat(self.begin[number] - ends + size, size) + np.arange(ends[-1])], size


def opened_by_space(texts: pa.Array) -> pa.Array:
    """Texts as the vocabulary sees them: each but the empty ones starts with a space; null counts as empty."""
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    return pc.if_else(pc.equal(texts, ""), nothing, pc.binary_join_element_wise(space, texts, nothing))


@lru_cache(maxsize=1)
def part_ids(path: str) -> PartIds:
    return PartIds(path)


def encode_texts(docs: DataFrame, model: str | None = None, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Adds ``ids_col``, the ids of each whole text, without begin or end ids.

    ``model`` is the path of a SentencePiece BPE model on every worker (default: the one in the folder named
    by TOKENIZER_DIR).  A null or empty text has no ids.  All other columns and repeated rows stay; a column
    called ``ids_col`` is replaced.  An empty table gives an empty table.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    kept = docs.drop(ids_col)
    at = kept.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = part_ids(path)
        for batch in batches:
            for lo, hi, data, offsets in text_slices(opened_by_space(batch.column(at))):
                ids, starts = ids_of(data, offsets)
                found = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.view(np.int32)))
                yield batch.slice(lo, hi - lo).append_column(ids_col, found)

    schema = T.StructType([*kept.schema.fields, T.StructField(ids_col, T.ArrayType(T.IntegerType(), False))])
    return kept.mapInArrow(encode, schema)


def decode_text(words: Vocabulary, ids: np.ndarray) -> str:
    """The text of some ids, as the library's ``decode`` gives it."""
    control = words.is_control[ids]
    if control.any():  # these have no text, but separate bytes
        runs = [run for run in np.split(ids, np.flatnonzero(control)) if len(run) > words.is_control[run[:1]].sum()]
        runs = [run[1:] if words.is_control[run[0]] else run for run in runs]
    else:
        runs = [ids] if len(ids) else []
    texts = [words.spell(run) for run in runs]
    if texts and words.is_normal[runs[0][0]]:
        texts[0] = texts[0].removeprefix(b" ")  # put before every text
    return "".join([text.decode("utf-8", "each_byte") for text in texts])


def decode_ids(rows: DataFrame, model: str | None = None, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Adds ``text_col``, the text that each row's ids stand for; null or no ids give an empty text.

    Bytes that form no character become U+FFFD.  A column called ``text_col`` is replaced; ``model`` is as in
    ``encode_texts``.  Ids outside the vocabulary end the job.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    kept = rows.drop(text_col)
    at = kept.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            texts = [decode_text(words, ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else np.zeros(0, np.int64))
                     for ids in batch.column(at)]
            yield batch.append_column(text_col, pa.array(texts, pa.string()))

    return kept.mapInArrow(decode, T.StructType([*kept.schema.fields, T.StructField(text_col, T.StringType())]))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids and of the text that these decode to."""
    ids = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"))
    return decode_ids(ids).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
