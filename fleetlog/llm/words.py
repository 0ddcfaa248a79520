"""Words of whole Arrow text columns as 64-bit hashes, computed with NumPy over the column's bytes.

A text column arrives as one byte buffer with offsets.  Word borders, word hashes and the hashes of
runs of words all come from array operations over that buffer, so no Python object is made per word.
Hashes are polynomials over random byte (or word) values modulo 2**64, then mixed; they depend only on
the word itself, so equal words hash alike in every task.
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; the working arrays take about 30 times as much.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C1B
_MASK = (1 << 64) - 1
_LOW_BITS = 18

#: Bytes that belong to words: everything but space and the control characters tab to carriage return.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes that belong to words: ASCII letters and digits, and all bytes of non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_EXACT = np.random.default_rng(20240229).integers(1, _MASK, 256, np.uint64, endpoint=True)
_FOLDED = _EXACT.copy()
_FOLDED[0x41:0x5B] = _EXACT[0x61:0x7B]

def _powers(base: int, step: int = 1) -> np.ndarray:
    """base**0, base**step, base**(2 * step) ... modulo 2**64, as many as the low bits of an exponent need."""
    table = np.full(1 << _LOW_BITS, pow(base, step, 1 << 64), np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


#: Powers of the base and of its inverse, for the low and the high bits of an exponent below 2**36.
_UP, _UP_HIGH = _powers(_BASE), _powers(_BASE, 1 << _LOW_BITS)
_DOWN, _DOWN_HIGH = _powers(pow(_BASE, -1, 1 << 64)), _powers(pow(_BASE, -1, 1 << 64), 1 << _LOW_BITS)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _sums(values: np.ndarray) -> np.ndarray:
    """Sums of values[i] * base**i over all i before each place."""
    sums = np.zeros(len(values) + 1, np.uint64)
    for block, at in enumerate(range(0, len(values), 1 << _LOW_BITS)):
        part = values[at : at + (1 << _LOW_BITS)]
        np.multiply(part, _UP[: len(part)] * _UP_HIGH[block], out=sums[at + 1 : at + 1 + len(part)])
    return np.cumsum(sums, out=sums)


def _down(places: np.ndarray) -> np.ndarray:
    """base**-place for every place."""
    return _DOWN[places & ((1 << _LOW_BITS) - 1)] * _DOWN_HIGH[places >> _LOW_BITS]


def _ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for every pair, whatever the position in the buffer."""
    sums = _sums(values)
    return (sums[end] - sums[start]) * _down(start)


def byte_ranges_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the exact bytes of every range."""
    return mix(_ranges(_EXACT[data], start, end) + (end - start).astype(np.uint64))


def folded_ranges_hash(data: np.ndarray, start: np.ndarray, ends: list[np.ndarray]) -> list[np.ndarray]:
    """Hashes of the bytes from each start to several ends, A-Z as a-z."""
    sums, back = _sums(_FOLDED[data]), _down(start)
    return [mix((sums[end] - sums[start]) * back) for end in ends]


class Words(NamedTuple):
    """Words of some texts: byte range and hash of each; text i has the words first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a text column into runs of whole texts of about ``most`` bytes; null counts as empty.

    Yields the first and last (exclusive) row, the bytes, and where each text starts in them.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most, "right")) - 1)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def blocks(data: np.ndarray, word_bytes: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cuts ``data`` into ranges of about ``most`` bytes, after bytes outside words.  A longer word stays whole."""
    at = 0
    while at < len(data):
        end, back = at + most, 1 << 10
        while end < len(data):
            outside = ~word_bytes[data[max(at, end - back) : end]]
            if outside.any():
                end -= int(outside[::-1].argmax())
                break
            if back < most:
                back *= 8
            else:
                end += most
        end = min(end, len(data))
        yield at, end
        at = end


def _words_of(data: np.ndarray, edge: np.ndarray, word_bytes: np.ndarray, fold: bool) -> tuple[np.ndarray, ...]:
    """Start, end and hash of all words; texts border on each other at ``edge``."""
    inside = word_bytes[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    starts[edge] = inside[edge]  # a text ends a word even without a separator
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return start, end, mix(_ranges((_FOLDED if fold else _EXACT)[data], start, end) + (end - start).astype(np.uint64))


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED, fold: bool = True) -> Words:
    """Words (maximal runs of ``word_bytes``) of the texts in ``data``; ``fold`` hashes A-Z as a-z.

    The bytes are read in blocks, so that a very long text takes memory for its words only.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for lo, hi in blocks(data, word_bytes):
        edge = offsets[np.searchsorted(offsets, lo, "right") : np.searchsorted(offsets, hi)] - lo
        start, end, hashes = _words_of(data[lo:hi], edge, word_bytes, fold)
        found.append((start + lo, end + lo, hashes))
    start, end, hashes = (np.concatenate(part) for part in zip(*found, strict=True))
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``n`` consecutive words of one text."""
    last = np.repeat(words.first[1:], np.diff(words.first))
    start = np.flatnonzero(np.arange(len(words.hash)) + n <= last)
    return start, mix(_ranges(words.hash, start, start + n) + np.uint64(n))


def whole_texts(words: Words) -> np.ndarray:
    """One hash of each text's whole word sequence."""
    return mix(_ranges(words.hash, words.first[:-1], words.first[1:]) + np.diff(words.first).astype(np.uint64))
