"""Finding which 64-bit keys occur more than once in a corpus, for filtering later passes over it."""
from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlog.llm.words import mix, text_slices

#: A filter never takes more memory than this; over more keys it only lets more of the others through.
MOST_FILTER_BYTES = 64 << 20
BITS_PER_KEY = 12
PROBES = 3

_STEP = 0xC2B2AE3D27D4EB4F


def _slot(keys: np.ndarray, probe: int, size: np.ndarray | np.uint64) -> np.ndarray:
    return mix(keys + np.uint64(probe * _STEP % (1 << 64))) % size if probe else keys % size


class KeyFilter:
    """Bloom filters, one for each bucket of keys: true for every key that was added, and for few others."""

    def __init__(self, parts: list[np.ndarray]):
        self.bits = np.concatenate(parts)
        sizes = np.array([len(p) * 8 for p in parts], np.uint64)
        self.begin, self.size = np.cumsum(sizes) - sizes, sizes

    @staticmethod
    def build(keys: np.ndarray, most_bytes: int) -> np.ndarray:
        size = min(len(keys) * BITS_PER_KEY // 8 + 1, most_bytes) * 8
        bits = np.zeros(size, bool)
        for probe in range(PROBES):
            bits[_slot(keys, probe, np.uint64(size))] = True
        return np.packbits(bits, bitorder="little")

    def has(self, keys: np.ndarray) -> np.ndarray:
        bucket, held = in_buckets(keys, len(self.size)), np.arange(len(keys))
        for probe in range(PROBES):
            slot = _slot(keys[held], probe, self.size[bucket[held]]) + self.begin[bucket[held]]
            held = held[(self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        out = np.zeros(len(keys), bool)
        out[held] = True
        return out


def in_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each key, by its highest bits."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def number_of_buckets(rows: DataFrame) -> int:
    """Buckets that grow with the input, so that each stays small."""
    return 4 * max(4, rows.rdd.getNumPartitions())


def text_keys(keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """Keys of a text column, slice by slice, where ``keys_of`` gives them from bytes and offsets."""

    def read(column: pa.Array) -> Iterator[np.ndarray]:
        for _, _, data, offsets in text_slices(column, 8 << 20):
            yield keys_of(data, offsets)

    return read


def repeated_keys(rows: DataFrame, keys_of: Callable[[pa.Array], Iterator[np.ndarray]],
                  often: tuple[int, ...] = (2,)) -> list[KeyFilter]:
    """For each number in ``often``, a filter of the keys that occur at least so many times over all rows.

    ``keys_of`` gives the keys of the rows' only column in slices.  They are counted where they are read, so
    that a slice sends a key once however often it has it, and only bits reach the driver.
    """
    buckets = number_of_buckets(rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in keys_of(batch.column(0)):
                keys, n = np.unique(found, return_counts=True)
                cuts = np.searchsorted(in_buckets(keys, buckets), np.arange(buckets + 1))
                parts = [(b, keys[lo:hi].tobytes(), np.minimum(n[lo:hi], 255).astype(np.uint8).tobytes())
                         for b, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if lo < hi]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in parts], pa.int32()), *(pa.array([r[k] for r in parts], pa.binary()) for k in (1, 2))],
                    ["bucket", "keys", "counts"])

    def repeated(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint8).astype(np.int64)
        order = np.argsort(keys)
        keys = keys[order]
        at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        keys, counts = keys[at], np.add.reduceat(counts[order], at)
        bits = [KeyFilter.build(keys[counts >= n], MOST_FILTER_BYTES // buckets).tobytes() for n in often]
        return pa.table({"bucket": table.column("bucket")[:1], "bits": pa.array([bits], pa.list_(pa.binary()))})

    found = dict(rows.mapInArrow(count, "bucket int, keys binary, counts binary").groupBy("bucket")
                 .applyInArrow(repeated, "bucket int, bits array<binary>").collect())
    none = KeyFilter.build(np.zeros(0, np.uint64), 1)
    return [KeyFilter([np.frombuffer(found[b][k], np.uint8) if b in found else none for b in range(buckets)])
            for k in range(len(often))]
