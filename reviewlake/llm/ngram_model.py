"""A word pair model with deleted interpolation, and the texts' probabilities under it.

The probability of a word after another mixes three estimates: how often it followed that
word, how often it occurs at all, and one share for every word.  The mixture weights depend
on how often the word before occurs.  Expectation-maximisation learns them from counts that
leave out the occurrence in question.

Counts of frequent words, a list of bounded size, are sent to all tasks.  Pairs of listed words
meet the other occurrences of their kind in one shuffle, packed: a row holds thousands of
sorted keys and the texts they come from.  Rarer words first meet their own kind, which counts
them, and then all that follows the same word.  So every word and pair has its exact count,
however large the list is.  The pairs are kept where they met: the weights are learned from all
of them, and then each is scored.  A last shuffle brings each text's sums together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm.importance import kth_largest
from reviewlake.llm.sums import summed
from reviewlake.llm.words import mix, words_of
from reviewlake.session import cut_lineage

#: Words whose counts are sent to the tasks: 16 bytes each.
LISTED = 1 << 19
#: Tokens that meet in one place, and that a task packs at a time.
TOKENS_TOGETHER, TOKENS_PACKED = 4_000_000, 1_000_000
BUCKETS = 12
_END = np.uint64(0x656E64)
_LEVELS = 64
_PAIR, _RARE, _OWN, _SUMS = range(4)
#: Words are numbered by their place in the list; others by their hash, with this bit set.
_UNLISTED = np.uint64(1 << 63)


@dataclass
class Vocabulary:
    hashes: np.ndarray  # of the listed words, sorted
    counts: np.ndarray
    tokens: int  # in all texts learned from
    distinct: int
    texts: int

    def __post_init__(self):
        #: By place in the list; the last place is the start of a text.
        self.context = np.append(self.counts, self.texts).astype(np.float64)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Place in the list, or its length for words that are not listed."""
        n = len(self.hashes)
        if not n:
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), n - 1)
        return np.where(self.hashes[at] == hashes, at, n)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and the text of each."""
    words = words_of(texts)
    text = words.text_of_word()
    out = np.full(len(text) + len(texts), _END)
    out[np.arange(len(text)) + text] = words.hashes
    return out, np.repeat(np.arange(len(texts)), np.diff(words.first) + 1)


def vocabulary(texts: DataFrame, listed: int = LISTED) -> Vocabulary:
    """Counts over all rows of ``texts`` (``text``, ``held_out``) that are not held out."""

    def count(batches):
        held, size = [], 0

        def merged():
            h, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in batches:
            tokens, _ = _tokens(batch.filter(pa.compute.invert(batch.column(1))).column(0))
            held.append(tokens)
            size += len(tokens)
            if size > 4 * TOKENS_PACKED:
                yield merged()
                held, size = [], 0
        if size:
            yield merged()

    counts = cut_lineage(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    tokens, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    least = kth_largest(counts.select(F.col("n").cast("double")), listed) if distinct > listed else 0
    # More than ``listed`` words may reach the least count, so it is left out itself.
    rows = counts.where(F.col("n") > least).toArrow()
    hashes = rows["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], rows["n"].to_numpy()[order], tokens or 0, distinct, texts.where("NOT held_out").count())


def _packed(x: np.ndarray) -> bytes:
    return pa.compress(x.tobytes(), codec="zstd", asbytes=True)


def _unpacked(x: bytes, kind, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(x, n * np.dtype(kind).itemsize, codec="zstd"), kind)


def _numbered(tokens: np.ndarray, text: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Number of each token's word and of the word before it."""
    place = words.places(tokens)
    word = np.where(place < len(words.hashes), place.astype(np.uint64), _UNLISTED | (tokens >> np.uint64(1)))
    before = np.roll(word, 1)
    before[np.diff(text, prepend=-1) > 0] = len(words.hashes)
    return word, before


def _split(keys: np.ndarray, owners: np.ndarray, parts: int):
    """``part, n, keys, owners`` for each part of the keys; keys as differences of the sorted."""
    part = (mix(keys) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((keys, part))
    keys, owners, edge = keys[order], owners[order], np.searchsorted(part[order], np.arange(parts + 1))
    for k in np.flatnonzero(np.diff(edge)):
        a, b = edge[k], edge[k + 1]
        yield int(k), int(b - a), _packed(np.diff(keys[a:b], prepend=np.uint64(0))), _packed(owners[a:b])


def _split_rare(found: np.ndarray, by: np.ndarray, parts: int):
    """``part, n, columns`` for each part of the columns ``found``, dealt by the words ``by``."""
    part = (mix(by) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    edge = np.searchsorted(part[order], np.arange(parts + 1))
    for k in np.flatnonzero(np.diff(edge)):
        yield int(k), int(edge[k + 1] - edge[k]), _packed(found[:, order[edge[k] : edge[k + 1]]])


def _unpacked_rare(held: list) -> np.ndarray:
    """Columns: word before, word, its count, first row of the stretch, and text with its mark."""
    return np.concatenate([_unpacked(a, np.uint64, 5 * n).reshape(5, n) for _, n, a, _ in held], 1)


@dataclass
class _Met:
    """Occurrences of pairs that met in one part, and the counts of the distinct pairs."""

    which: np.ndarray  # distinct pair of each occurrence
    owner: np.ndarray  # text of each occurrence, counted through all stretches
    first_rows: np.ndarray  # of the stretches
    sizes: np.ndarray  # texts of each stretch, up to the last that has a pair here
    seen: np.ndarray  # how often each pair occurs in the texts learned from
    context: np.ndarray  # how often its first word does
    word: np.ndarray  # how often its second word does
    unlisted: np.ndarray  # whether the second word is not in the list


def _met(kind: int, held: list, words: Vocabulary) -> _Met:
    listed = len(words.hashes)
    if kind == _PAIR:
        flagged = np.concatenate([_unpacked(b, np.uint32, n) for _, n, _, b in held])
        first_rows, lengths = np.array([first for first, *_ in held]), np.array([n for _, n, *_ in held])
        sizes = np.maximum.reduceat(flagged, np.cumsum(lengths) - lengths).astype(np.int64) // 2 + 1
        start = np.repeat((np.cumsum(sizes) - sizes).astype(np.uint32), lengths)
        keys = np.concatenate([np.cumsum(_unpacked(a, np.uint64, n), dtype=np.uint64) for _, n, a, _ in held])
        keys, which = np.unique(keys, return_inverse=True)
        seen = np.bincount(which[flagged % 2 == 1], minlength=len(keys))
        context = words.context[(keys >> np.uint64(32)).astype(np.int64)]
        word = words.counts[(keys & np.uint64((1 << 32) - 1)).astype(np.int64)]
        unlisted = np.zeros(len(keys), bool)
    else:
        before, after, count, first, flagged = _unpacked_rare(held)
        first_rows, stretch = np.unique(first.astype(np.int64), return_inverse=True)
        sizes = np.zeros(len(first_rows), np.int64)
        np.maximum.at(sizes, stretch, (flagged // 2).astype(np.int64) + 1)
        start = (np.cumsum(sizes) - sizes).astype(np.uint64)[stretch]
        _, at, which = np.unique(mix(before) * np.uint64(3) + after, return_index=True, return_inverse=True)
        seen = np.bincount(which[flagged % 2 == 1], minlength=len(at))
        _, group = np.unique(before, return_inverse=True)
        followed = np.bincount(group, weights=flagged % 2)[group[at]]
        before, after, count = before[at], after[at], count[at]
        place = lambda x: np.minimum(x, np.uint64(listed)).astype(np.int64)
        context = np.where(before < _UNLISTED, words.context[place(before)], followed)
        unlisted = after >= _UNLISTED
        word = np.where(unlisted, count, np.append(words.counts, 0)[place(after)])
    return _Met(which, (start + flagged // 2).astype(np.int32), first_rows, sizes, seen, context, word, unlisted)


def _groups(batches):
    """``kind`` and rows ``first_row, n, keys, owners`` of each part, from rows sorted by both."""
    now, held = None, []
    for batch in batches:
        for part, kind, *row in zip(*(c.to_pylist() for c in batch.columns[:6])):
            if (part, kind) != now and held:
                yield now[1], held
                held = []
            now = (part, kind)
            held.append(row)
    if held:
        yield now[1], held


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(BUCKETS - 1, np.log2(np.maximum(context, 1)) / 2).astype(np.int64)


def met_pairs(docs: DataFrame, id_col: str, text_col: str, held_out, words: Vocabulary, parts: int) -> DataFrame:
    """Rows of packed pairs, all occurrences of a pair and of an unlisted first word in one part;
    and for each stretch of texts a row with its ids and first sums."""
    sent = docs.sparkSession.sparkContext.broadcast(words)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"))
    id_type = docs.select(id_col).limit(0).toArrow().schema.field(0).type
    fields = ["part", "kind", "first_row", "n", "keys", "owners", "ids", "held_out"]
    schema = T.StructType([T.StructField(f, T.LongType()) for f in fields[:4]] + [T.StructField(f, T.BinaryType()) for f in fields[4:6]])
    schema = schema.add("ids", T.ArrayType(docs.schema[id_col].dataType)).add("held_out", T.ArrayType(T.BooleanType()))
    arrow = pa.schema([*[(f, pa.int64()) for f in fields[:4]], *[(f, pa.binary()) for f in fields[4:6]], ("ids", pa.list_(id_type)), ("held_out", pa.list_(pa.bool_()))])
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    def send(batches):
        def flushed(held):
            batch = pa.Table.from_batches(held).combine_chunks()
            ids, text, out_of = batch["id"].to_pylist(), batch["text"].combine_chunks(), batch["held_out"].to_numpy()
            words = sent.value
            tokens, owner = _tokens(text)
            word, before = _numbered(tokens, owner, words)
            flagged = (owner * 2 + ~out_of[owner]).astype(np.uint32)
            first = batch["row"][0].as_py()
            listed = word < _UNLISTED
            logs = np.append(np.log10(words.counts + 0.5), 0.0)[np.minimum(word, np.uint64(len(words.counts))).astype(np.int64)]
            count = lambda w=None: np.bincount(owner, weights=w, minlength=len(ids))
            sums = np.stack([count(), count(listed), count(logs), np.zeros(len(ids))])
            rows = [(int(first) % parts, _OWN, first, len(ids), _packed(sums), None, ids, out_of.tolist())]
            both = listed & (before < _UNLISTED)
            rows += [(k, _PAIR, first, n, a, b, None, None) for k, n, a, b in _split(before[both] << np.uint64(32) | word[both], flagged[both], parts)]
            word, before, flagged = word[~both], before[~both], flagged[~both]
            found = np.stack([before, word, np.zeros_like(word), np.full_like(word, first), flagged.astype(np.uint64)])
            rows += [(k, _RARE, first, n, a, None, None, None) for k, n, a in _split_rare(found, np.where(word < _UNLISTED, before, word), parts)]
            return batch_of(rows)

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > 6 * TOKENS_PACKED:
                yield flushed(held)
                held, size = [], 0
        if held:
            yield flushed(held)

    def count_rare(batches):
        """Unlisted words get their counts, and go on to where the word before them is counted."""
        held, now = [], None

        def counted(held):
            found = _unpacked_rare(held)
            before, word, _, _, flagged = found
            _, which = np.unique(word, return_inverse=True)
            found[2] = np.bincount(which, weights=flagged % 2)[which]
            return batch_of([(k, _RARE, 0, n, a, None, None, None) for k, n, a in _split_rare(found, np.where(before < _UNLISTED, word, before), parts)])

        for batch in batches:
            rare = np.array(batch.column(1)) == _RARE
            if not rare.all():
                yield batch.filter(pa.array(~rare))
            for part, _, *row in zip(*(c.to_pylist() for c in batch.filter(pa.array(rare)).columns[:6])):
                if part != now and held:
                    yield counted(held)
                    held = []
                now = part
                held.append(row)
        if held:
            yield counted(held)

    together = lambda df: df.repartition(parts, "part").sortWithinPartitions("part", "kind")
    met = cut_lineage(together(rows.mapInArrow(send, schema)).mapInArrow(count_rare, schema))
    return met.where(F.col("kind") != _RARE).unionByName(together(met.where(F.col("kind") == _RARE)))


def learned_weights(pairs: DataFrame, words: Vocabulary, rounds: int = 50) -> np.ndarray:
    """Weights of the three estimates for each bucket of contexts, from all of ``met_pairs``."""
    sent = pairs.sparkSession.sparkContext.broadcast(words)

    def tally(batches):
        out = np.zeros(size, np.int64)
        # Levels of half a power of two; the last one is for 0.
        level = lambda x: np.where(x > 0, np.clip(np.round(-2 * np.log2(np.maximum(x, 1e-300))), 0, _LEVELS - 2), _LEVELS - 1).astype(np.int64)
        for kind, held in _groups(batches):
            met = _met(kind, held, sent.value)
            rest = (met.seen - 1) / np.maximum(1, met.context - 1)
            cell = (_bucket(met.context) * _LEVELS + level(rest)) * _LEVELS + level(met.word / max(1, sent.value.tokens))
            out += np.bincount(cell, weights=met.seen, minlength=size).astype(np.int64)
        return out

    size = BUCKETS * _LEVELS * _LEVELS
    counts = summed(pairs.where(F.col("kind") != _OWN), tally, size).reshape(BUCKETS, _LEVELS, _LEVELS)
    value = np.append(2.0 ** (-np.arange(_LEVELS - 1) / 2), 0.0)
    estimates = np.stack(np.broadcast_arrays(value[:, None], value[None, :], 1 / (words.distinct + 1)))
    weights = np.full((BUCKETS, 3), 1 / 3)
    for b in range(BUCKETS):
        if not counts[b].any():  # as the next rarer contexts, and for these as good as no pairs
            weights[b] = weights[b - 1] if b else (0.01, 0.98, 0.01)
            continue
        for _ in range(rounds):
            mixed = weights[b][:, None, None] * estimates
            weights[b] = (counts[b] * mixed / np.maximum(mixed.sum(0), 1e-300)).sum((1, 2)) / counts[b].sum()
        weights[b] = np.maximum(weights[b], 1e-6) / np.maximum(weights[b], 1e-6).sum()
    return weights


def score_texts(docs: DataFrame, id_col: str, text_col: str, held_out, listed: int = LISTED) -> tuple[DataFrame, Vocabulary]:
    """``id, held_out, n_tokens, n_known, log_counts, score`` for each row of ``docs``.

    ``held_out``: a condition; the model learns from the rows where it isn't true.  ``score`` is
    the log10 probability of the text, its end included.  ``n_known`` counts the tokens that
    occur in the texts learned from, and ``log_counts`` sums log10(count + 0.5) over all tokens.
    A null text counts as empty, which is an end alone.

    After a word that the texts learned from don't have, the pair estimate is left out.
    """
    spark = docs.sparkSession
    held = F.coalesce(held_out, F.lit(False))
    words = vocabulary(docs.select(F.col(text_col).alias("text"), held.alias("held_out")), listed)
    parts = max(1, -(-words.tokens // TOKENS_TOGETHER))
    pairs = met_pairs(docs, id_col, text_col, held, words, parts)
    sent = spark.sparkContext.broadcast((words, learned_weights(pairs, words)))
    id_type = docs.select(id_col).limit(0).toArrow().schema.field(0).type
    arrow = pairs.limit(0).toArrow().schema

    def score(batches):
        """For each stretch of texts the sums that a part's pairs add to it."""

        def added(kind, held):
            words, weights = sent.value
            met = _met(kind, held, words)
            bucket = _bucket(met.context)
            chance = weights[bucket, 0] * met.seen
            chance /= np.maximum(1, met.context)
            chance += weights[bucket, 1] * met.word / max(1, words.tokens)
            chance += weights[bucket, 2] / (words.distinct + 1)
            chance[met.context == 0] /= weights[0, 1:].sum()
            at = np.concatenate([[0], np.cumsum(met.sizes)])
            total = lambda x: np.bincount(met.owner, weights=x[met.which], minlength=at[-1])
            sums = np.zeros((4, at[-1]))
            if kind == _RARE:
                sums[1], sums[2] = total(met.unlisted & (met.word > 0)), total(np.where(met.unlisted, np.log10(met.word + 0.5), 0))
            sums[3] = total(np.log10(chance, out=chance))
            rows = [(0, _SUMS, int(first), int(n), _packed(sums[:, a : a + n]), None, None, None) for first, n, a in zip(met.first_rows, met.sizes, at)]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

        for kind, held in _groups(batches):
            yield added(kind, held)

    result = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("held_out", T.BooleanType())])
    for name, kind in (("n_tokens", T.LongType()), ("n_known", T.LongType()), ("log_counts", T.DoubleType()), ("score", T.DoubleType())):
        result = result.add(name, kind)

    def combine(batches):
        now, sums, own = None, None, None

        def texts_of(ids, out_of, sums):
            columns = [pa.array(ids, id_type), pa.array(out_of), *[pa.array(np.round(x).astype(np.int64)) for x in sums[:2]], *map(pa.array, sums[2:])]
            return pa.RecordBatch.from_arrays(columns, result.names)

        for batch in batches:
            for _, kind, first, n, a, _, ids, out_of in zip(*(c.to_pylist() for c in batch.columns)):
                part = _unpacked(a, np.float64, 4 * n).reshape(4, n)
                if first != now:
                    if own:
                        yield texts_of(*own, sums)
                    now, own, sums = first, (ids, out_of), part.copy()  # a stretch's own row sorts first
                else:
                    sums[:, :n] += part
        if own:
            yield texts_of(*own, sums)

    sums = pairs.where(F.col("kind") != _OWN).mapInArrow(score, pairs.schema).unionByName(pairs.where(F.col("kind") == _OWN))
    return sums.repartition("first_row").sortWithinPartitions("first_row", "kind", "keys").mapInArrow(combine, result), words
