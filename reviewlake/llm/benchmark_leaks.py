"""Passages of benchmark items in documents.

Each window of a document that is as long as an item gets a SimHash fingerprint of its word
shingles.  Fingerprints within a Hamming radius of an item's are found through an index over
blocks of their bits: of eight blocks, one at least differs in two bits or fewer.  These
candidates are then compared by the exact similarity of their shingles, counted with repeats.
A shingle counts the same however many items hold it, so a match depends on the item alone.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm.words import Words, shingle_hashes, words_of

SHINGLE_WORDS = 5
#: The largest radius for which one of 8 blocks must be within 2 bits.
RADIUS = 23
#: Items that are looked for in one pass over the documents.
ITEMS_AT_ONCE = 4096


@dataclass
class _Items:
    """Items that have the same number of words to a shingle."""

    words: int
    ids: list
    sets: list[Counter[int]]  # count of each shingle
    known: np.ndarray  # sorted shingles
    lengths: np.ndarray  # in shingles
    prints: np.ndarray
    index: np.ndarray  # [block, value, items / 8]: the items within 2 bits


def _signs(shingles: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.float32) * 2 - 1


def _packed(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1)


def _near_values() -> np.ndarray:
    """Masks of a byte with up to 2 bits set."""
    return np.array([sum(1 << i for i in c) for k in range(3) for c in combinations(range(8), k)], np.uint8)


def _prepared(ids: list, texts: list[str]) -> list[_Items]:
    words = words_of(pa.array(texts, pa.string()))
    counts, out = np.diff(words.first), []
    for size in sorted(set(np.minimum(counts, SHINGLE_WORDS).tolist()) - {0}):
        which = np.flatnonzero(np.minimum(counts, SHINGLE_WORDS) == size)
        part = words_of(pa.array([texts[i] for i in which], pa.string()))
        shingles, first = shingle_hashes(part, size)
        lists = [shingles[a:b] for a, b in zip(first[:-1], first[1:])]
        sets = [Counter(x.tolist()) for x in lists]
        prints = _packed(np.stack([_signs(x).sum(0) for x in lists]))
        index = np.zeros((8, 256, -(-len(which) // 8)), np.uint8)
        for item, value in enumerate(prints):
            for block in range(8):
                index[block, value[block] ^ _near_values(), item >> 3] |= 128 >> (item & 7)
        out.append(_Items(size, [ids[i] for i in which], sets, np.unique(shingles), np.array([len(x) for x in lists]), prints, index))
    return out


def _similarity(a: Counter[int], b: Counter[int]) -> float:
    """Jaccard with repeats: sum of the smaller counts over sum of the larger."""
    both = (a & b).total()
    return both / (a.total() + b.total() - both)


def _matches(words: Words, items: _Items, least: float):
    """``text, item, similarity, first word, words`` of the windows that reach ``least``."""
    shingles, first = shingle_hashes(words, items.words)
    if not len(shingles):
        return
    at = np.minimum(np.searchsorted(items.known, shingles), len(items.known) - 1)
    known = items.known[at] == shingles
    for text in np.unique(np.searchsorted(first, np.flatnonzero(known), side="right") - 1):
        a, b = first[text], first[text + 1]
        h, shared = shingles[a:b], np.concatenate([[0], np.cumsum(known[a:b])])
        for length in np.unique(np.minimum(items.lengths, b - a)):
            # The similarity is at most the share of the window that is in any item.
            starts = np.flatnonzero(shared[length:] - shared[:-length] >= least * length - 1e-9)
            if not len(starts):
                continue
            votes = np.concatenate([np.zeros((1, 64)), np.cumsum(_signs(h[starts[0] : starts[-1] + length]), 0, np.float64)])
            prints = _packed(votes[starts - starts[0] + length] - votes[starts - starts[0]])
            near = np.zeros((len(starts), items.index.shape[2]), np.uint8)
            for block in range(8):
                near |= items.index[block, prints[:, block]]
            window, item = np.nonzero(np.unpackbits(near, axis=1)[:, : len(items.ids)])
            apart = np.bitwise_count(prints[window] ^ items.prints[item]).sum(1)
            close = (apart <= RADIUS) & (np.minimum(items.lengths[item], b - a) == length)
            for x, i in zip(starts[window[close]], item[close]):
                if (similar := _similarity(Counter(h[x : x + length].tolist()), items.sets[i])) >= least:
                    yield int(text), int(i), similar, int(x), int(length + items.words - 1)


def benchmark_passages(docs: DataFrame, id_col: str, text_col: str, items: DataFrame, item_id: str, item_text: str, least: float = 0.75) -> DataFrame:
    """``id``, ``item_id``, ``similarity``, ``first_word`` and ``n_words`` of the best window for
    each document and item that have one of at least ``least``.

    A shingle is five words, or all words of a shorter item; all count the same.  Documents that are shorter than an item are one window.
    Rows with the same id are taken together.  Null and empty texts match nothing.  The items
    are looked for in blocks of ``ITEMS_AT_ONCE``, so what is sent to the tasks is bounded.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = T.StructField("item_id", items.schema[item_id].dataType)
    schema = T.StructType([narrow.schema["id"], kind])
    schema = schema.add("similarity", T.DoubleType()).add("first_word", T.LongType()).add("n_words", T.LongType())
    arrow_kind = items.select(item_id).limit(0).toArrow().schema.field(0).type

    def block(ids: list, texts: list[str]) -> DataFrame:
        sent = spark.sparkContext.broadcast(_prepared(ids, texts))

        def find(batches):
            for batch in batches:
                words = words_of(batch.column(1))
                found = [(text, group.ids[i], *more) for group in sent.value for text, i, *more in _matches(words, group, least)]
                if found:
                    text, ids, similarity, start, n = map(list, zip(*found))
                    columns = [batch.column(0).take(pa.array(text)), pa.array(ids, arrow_kind), pa.array(similarity), pa.array(start), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)

        return narrow.mapInArrow(find, schema)

    out, ids, texts = spark.createDataFrame([], schema), [], []
    for row in items.where(F.col(item_text).isNotNull()).select(item_id, item_text).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == ITEMS_AT_ONCE:
            out, ids, texts = out.unionByName(block(ids, texts)), [], []
    if ids:
        out = out.unionByName(block(ids, texts))
    best = F.max_by(F.struct("similarity", "first_word", "n_words"), F.struct("similarity", -F.col("first_word"), "n_words"))
    return out.groupBy("id", "item_id").agg(best.alias("best")).select("id", "item_id", "best.*")
