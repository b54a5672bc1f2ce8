"""Words of whole Arrow batches of texts as 64-bit hashes, in numpy.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  All of these are ASCII, so the words of the
UTF-8 bytes are the words of the text.  One call handles every text of a batch at once, and
hashes its words eight bytes at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Kind of each byte: 0 for blanks; a word is a run of bytes of one kind.
WORDS = np.ones(256, np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0
#: With these, punctuation is parted from letters and digits.
WORDS_AND_MARKS = WORDS * 2
WORDS_AND_MARKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit number over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of a batch in reading order.

    ``data``: all bytes; ``starts`` and ``ends``: of each word in them; ``hashes``: of each
    word; ``first``: index of each text's first word, with the number of words at its end;
    ``offsets``: of each text in the bytes.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array, and the offset of each text; null is empty."""
    texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def words_of(texts: pa.Array, kinds: np.ndarray = WORDS) -> Words:
    data, offsets = text_bytes(texts)
    kind = kinds[data]
    change = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True  # a text ends the word before it
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    return Words(data, starts, ends, _hashed(data, starts, ends), np.searchsorted(starts, offsets), offsets)


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.zeros(len(data) + 8, np.uint8)
    np.take(_LOWER, data, out=padded[: len(data)])
    eight = np.ndarray(len(data), "<u8", padded, strides=(1,))  # the eight bytes from each place on
    hashes = (ends - starts).astype(np.uint64) * _MULTIPLIER
    left, at, which = ends - starts, starts, None
    while len(left):
        used = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        chunk = eight[at] & (np.uint64(2**64 - 1) >> (np.uint64(64) - used))
        if which is None:
            hashes = mix(hashes ^ chunk)
            which = np.arange(len(left))
        else:
            hashes[which] = mix(hashes[which] * _MULTIPLIER ^ chunk)
        more = left > 8
        left, at, which = left[more] - 8, at[more] + 8, which[more]
    return hashes


def shingle_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``n`` words within a text, and the index of each text's first one.

    A text of one to ``n - 1`` words has one run: all its words.  Texts without words have none.
    """
    h, counts = words.hashes, np.diff(words.first)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    if not len(h):
        return np.zeros(0, np.uint64), first
    padded = np.concatenate([h, np.zeros(n, np.uint64)])
    out = np.zeros(len(h), np.uint64)
    for k in range(n):
        out = out * _MULTIPLIER + padded[k : k + len(h)]
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    out = out[at]
    short = np.flatnonzero((counts > 0) & (counts < n))
    whole = counts[short].astype(np.uint64)
    for k in range(n - 1):
        more = counts[short] > k
        whole[more] = whole[more] * _MULTIPLIER + h[words.first[short[more]] + k]
    out[first[short]] = whole
    return mix(out), first
