"""Bloom filters of 64-bit hashes, built by Spark tasks and merged over a shuffle.

A pair of filters tells hashes seen once from those seen again.  Pairs merge by bits: a bit
that two parts have both set counts as set twice, so a hash that two parts have each seen
once is in the merged second filter.  The second filter may name too many hashes, never too
few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PROBES = 2
BITS_PER_HASH = 12
#: 32 MB for each filter.  Beyond about 20 million hashes more of them are suspected wrongly.
MOST_BITS = 1 << 28
_SEGMENT = 1 << 16  # bytes


def bits_for(hashes: int) -> int:
    """A power of two of at least ``BITS_PER_HASH`` bits a hash, within the fixed bounds."""
    return min(MOST_BITS, 1 << max(19, int(hashes * BITS_PER_HASH - 1).bit_length()))


def _places(hashes: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    h = hashes.astype(np.uint64)
    for k in range(PROBES):
        yield ((h >> np.uint64(32 * k)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits.bit_length() + 1)).astype(np.int64)


def put(bitmap: np.ndarray, hashes: np.ndarray) -> None:
    bits = len(bitmap) * 8
    for at in _places(hashes, bits):
        at = np.unique(at)
        if len(at):
            byte = at >> 3
            new = np.flatnonzero(np.diff(byte, prepend=-1))
            bitmap[byte[new]] |= np.bitwise_or.reduceat((1 << (at & 7)).astype(np.uint8), new)


def has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    found = np.ones(len(hashes), bool)
    for at in _places(hashes, len(bitmap) * 8):
        found &= (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
    return found


def _segments(once: np.ndarray, twice: np.ndarray, base: int = 0) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(once), _SEGMENT):
        a, b = once[at : at + _SEGMENT], twice[at : at + _SEGMENT]
        if a.any():
            packed = [pa.compress(x.tobytes(), codec="zstd", asbytes=True) for x in (a, b)]
            yield pa.RecordBatch.from_pydict({"segment": pa.array([(base + at) // _SEGMENT], pa.int32()), "once": [packed[0]], "twice": [packed[1]]})


def seen(lists: DataFrame, bits: int, again: bool = False) -> np.ndarray:
    """Filter of the hashes in ``lists``, whose one column is an array of distinct longs; with
    ``again``, of those that several of its rows hold.  What reaches the driver is the filter,
    ``bits`` / 8 bytes."""

    def build(batches):
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            h, n = np.unique(batch.column(0).flatten().drop_null().to_numpy(zero_copy_only=False), return_counts=True)
            put(twice, h[(n > 1) | has(once, h)])
            put(once, h)
        yield from _segments(once, twice)

    def merge(batches):
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                a, b = (np.frombuffer(pa.decompress(row[k], _SEGMENT, codec="zstd"), np.uint8) for k in ("once", "twice"))
                if row["segment"] in held:
                    once, twice = held[row["segment"]]
                    twice |= b | (once & a)
                    once |= a
                else:
                    held[row["segment"]] = [a.copy(), b.copy()]
        for k, (once, twice) in held.items():
            yield from _segments(once, twice, k * _SEGMENT)

    schema = "segment int, once binary, twice binary"
    parts = lists.mapInArrow(build, schema).repartition("segment").mapInArrow(merge, schema)
    out = np.zeros(bits // 8, np.uint8)
    for row in parts.selectExpr("segment", "twice AS bits" if again else "once AS bits").collect():
        out[row.segment * _SEGMENT : (row.segment + 1) * _SEGMENT] = np.frombuffer(pa.decompress(bytes(row.bits), _SEGMENT, codec="zstd"), np.uint8)
    return out
