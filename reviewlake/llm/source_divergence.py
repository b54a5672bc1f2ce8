"""How differently the sources of each language use words.

Texts are taken apart in two steps.  First each document is split at blanks into chunks, which
are counted where they lie.  Then the counts of each chunk meet, wherever they come from, and are
put together.  So a chunk is searched for terms once, its terms take over its counts, and what
meets again for each term grows with the number of different chunks, not with that of texts.

A language keeps the terms of at least ``least_docs`` of its documents.  To decide that, no more
than that many documents of a source are named for a chunk, so frequent words cost no more than
rare ones and the result is still exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.words import text_bytes
from reviewlake.session import stored

LEAST_DOCS = 3
TOP_TERMS = 200
_BLOCK_BYTES = 1 << 25
_BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "16384", "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 23)}

_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[[9, 10, 11, 12, 13, 32]] = True
#: A term is a run of letters A-Z (lower-cased before) and characters beyond ASCII.
_IS_OUTSIDE = np.ones(256, bool)
_IS_OUTSIDE[[*range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Occurrences in one document of a source.  Documents are numbered from 0.  Of a source with
#: ``least_docs`` or more, so many stand for all, with the numbers -1, -2, ...
_ENTRY = np.dtype([("doc", "<i8"), ("source", "<i4"), ("n", "<i4")])
#: The same, with counts from all texts.
_MERGED = np.dtype([("doc", "<i8"), ("source", "<i4"), ("n", "<i8")])


def _pieces(texts: pa.Array, apart: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Longest runs of bytes outside ``apart``, A-Z lower-cased, in order, with the index of each
    one's text."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = ~apart[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    text = np.searchsorted(offsets, np.flatnonzero(begins), side="right") - 1
    at = np.append(np.flatnonzero(begins[inside]), inside.sum()).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(text), pa.py_buffer(at), pa.py_buffer(data[inside])).dictionary_encode(), text


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of spans given by start and size, one span after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Places at which a run of rows with equal values begins."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _capped(key: np.ndarray, source: np.ndarray, doc: np.ndarray, n: np.ndarray, least_docs: int) -> tuple[np.ndarray, ...]:
    """Rows ordered by key, source and document, which are distinct; ``least_docs`` of them are left
    where a key and source have as many or more, the first with the sum of all."""
    first = _firsts(key, source)
    docs = np.diff(np.append(first, len(key)))
    place = np.arange(len(key)) - np.repeat(first, docs)
    many = np.repeat(docs >= least_docs, docs)
    total = np.add.reduceat(n, first) if len(first) else n
    n = np.where(many, np.where(place == 0, np.repeat(total, docs), 0), n)
    keep = ~many | (place < least_docs)
    return key[keep], source[keep], np.where(many, -1 - place, doc)[keep], n[keep]


def _packed(entries: np.ndarray, starts: np.ndarray) -> pa.Array:
    at = np.append(starts, len(entries)).astype(np.int64) * entries.itemsize
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(entries.tobytes())]).cast(pa.binary())


def _entries(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a packed column, and the index of each row's first one."""
    data, offsets = text_bytes(column)
    return np.frombuffer(data.tobytes(), kind), offsets // kind.itemsize


def _counted(texts: pa.Array, sources: np.ndarray, base: int, least_docs: int) -> pa.RecordBatch:
    """One row for each chunk of a block of texts."""
    order = np.argsort(sources, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    chunks, text = _pieces(texts, _IS_BLANK)
    seen, n = np.unique(chunks.indices.to_numpy().astype(np.int64) * len(order) + rank[text], return_counts=True)
    chunk, doc = np.divmod(seen, len(order))
    chunk, source, doc, n = _capped(chunk, sources[order[doc]], base + order[doc], n, least_docs)
    entries = np.empty(len(n), _ENTRY)
    entries["doc"], entries["source"], entries["n"] = doc, source, n
    row = _firsts(chunk)
    return pa.RecordBatch.from_arrays([chunks.dictionary.take(pa.array(chunk[row])).cast(pa.string()), _packed(entries, row)], ["chunk", "found"])


def _with_terms(batches: Iterable[pa.RecordBatch], langs: np.ndarray, least_docs: int) -> Iterator[pa.RecordBatch]:
    """Rows of terms for rows of chunks, which come ordered by chunk; ``langs`` has each source's."""
    for batch in batches:
        chunks = batch.column(0).dictionary_encode()
        entries, at = _entries(batch.column(1), _ENTRY)
        chunk = np.repeat(chunks.indices.to_numpy().astype(np.int64), np.diff(at))
        # A document is in one row of a chunk only, so entries of a source are distinct or stand for enough.
        order = np.argsort(chunk * len(langs) + entries["source"], kind="stable")
        entries = entries[order]
        chunk, source, doc, n = _capped(chunk[order], entries["source"], entries["doc"], entries["n"].astype(np.int64), least_docs)
        merged = np.empty(len(n), _MERGED)
        merged["doc"], merged["source"], merged["n"] = doc, source, n
        start = _firsts(chunk, langs[source])
        chunk, lang, size = chunk[start], langs[source[start]], np.diff(np.append(start, len(n)))

        terms, owner = _pieces(chunks.dictionary, _IS_OUTSIDE)
        distinct = max(1, len(terms.dictionary))
        seen, times = np.unique(owner * distinct + terms.indices.to_numpy(), return_counts=True)
        owner, term = np.divmod(seen, distinct)
        first = np.searchsorted(owner, np.arange(len(chunks.dictionary) + 1))
        each = np.diff(first)[chunk]
        row, which = np.repeat(np.arange(len(chunk)), each), _spans(first[chunk], each)
        sizes = size[row]
        found = merged[_spans(start[row], sizes)]
        found["n"] *= np.repeat(times[which], sizes)
        columns = [pa.array(lang[row], pa.int32()), terms.dictionary.take(pa.array(term[which])).cast(pa.string()), _packed(found, np.cumsum(sizes) - sizes)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "found"])


def _kept(batches: Iterable[pa.RecordBatch], least_docs: int) -> Iterator[pa.RecordBatch]:
    """One row for each term that enough documents have; rows come ordered by language and term.
    The last term of a batch may go on in the next one: its counts wait, capped like all others."""
    waiting = None
    for batch in batches:
        lang, terms = batch.column(0).to_numpy(), batch.column(1).dictionary_encode()
        entries, at = _entries(batch.column(2), _MERGED)
        code = terms.indices.to_numpy()
        first = _firsts(lang, code)
        run = np.repeat(np.cumsum(np.isin(np.arange(len(lang)), first)) - 1, np.diff(at))
        names = list(zip(lang[first].tolist(), terms.dictionary.take(pa.array(code[first])).to_pylist()))
        source, doc, n = entries["source"], entries["doc"], entries["n"]
        if waiting:
            name, *held = waiting
            if name != names[0]:
                names, run = [name, *names], run + 1
            run = np.concatenate([np.zeros(len(held[0]), np.int64), run])
            source, doc, n = (np.concatenate(x) for x in zip(held, (source, doc, n)))
        order = np.lexsort((doc, source, run))
        run, source, doc, n = run[order], source[order], doc[order], n[order]
        same = _firsts(run, source, doc)
        run, source, doc, n = _capped(run[same], source[same], doc[same], np.add.reduceat(n, same), least_docs)
        end = np.searchsorted(run, len(names) - 1)
        waiting = (names[-1], source[end:], doc[end:], n[end:])
        yield from _enough(names[:-1], run[:end], source[:end], n[:end], least_docs)
    if waiting:
        name, source, _, n = waiting
        yield from _enough([name], np.zeros(len(n), np.int64), source, n, least_docs)


def _enough(names: list[tuple], run: np.ndarray, source: np.ndarray, n: np.ndarray, least_docs: int) -> Iterator[pa.RecordBatch]:
    enough = np.bincount(run, minlength=len(names)) >= least_docs
    if not enough.any():
        return
    run, source, n = (c[enough[run]] for c in (run, source, n))
    first = _firsts(run, source)
    n, run, source = np.add.reduceat(n, first), run[first], source[first]
    row = _firsts(run)
    lists = [pa.ListArray.from_arrays(pa.array(np.append(row, len(run)), pa.int32()), pa.array(c)) for c in (source.astype(np.int32), n)]
    lang, term = zip(*(names[i] for i in run[row]))
    yield pa.RecordBatch.from_arrays([pa.array(lang, pa.int32()), pa.array(term), pa.array(np.add.reduceat(n, row)), *lists], _TERMS)


_TERMS = ["lang", "term", "total", "sources", "counts"]


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= _BLOCK_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


@contextmanager
def _large_batches(spark: SparkSession) -> Iterator[None]:
    """Arrow batches of many narrow rows, bounded by their size."""
    before = {key: spark.conf.get(key, None) for key in _BATCH}
    for key, value in _BATCH.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * counts / totals)`` for counts up to their totals, by long division in
    steps of a thousand, which 64 bits hold."""
    whole, rest = np.zeros_like(counts), counts
    for _ in range(3):
        part, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + part
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _pair_sums(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Sum over terms (rows) of the divergence of each group (column) from each other one.

    Most terms occur in few groups.  The others' shares of a term are all the least they can be,
    so pairs of such groups are counted, not compared.
    """
    p, none = shares(counts + 1, totals), shares(np.ones_like(totals), totals)
    has = counts > 0
    absent = (~has).astype(np.int64)
    out = divergence(none[:, None], none[None, :]) * (absent.T @ absent)
    for i in range(len(totals)):
        mine = has[:, i]
        out[i] += divergence(p[mine, i, None], p[mine]).sum(0)
        out[:, i] += (divergence(none[None, :], p[mine, i, None]) * absent[mine]).sum(0)
    return out


def audit_sources(docs: DataFrame, text_col: str, lang_col: str, source_col: str, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """What sets each source of a language apart: ``lang``, ``source``, ``part``, ``item``, ``value``,
    ``rank``.

    A term's share p in a source is 1 plus the whole part of a billion times its occurrences
    there and one more, divided by those of all kept terms and one more for each.  The
    divergence from another share q is the whole part of (p - q)^2 / q.

    * ``pair``: ``item`` is another source of the language, ``value`` the sum of the divergences of all
      kept terms.
    * ``term``: ``item`` is a term with a greater share than in the whole language, ``value`` its
      divergence from that; the ``top`` first.

    Values are ranked from 1, the largest first, and equal ones by item.  Null texts, languages
    and sources count as empty ones.  A language without kept terms has pairs of value 0.
    The driver and each task hold the list of sources, of which the result has all pairs.
    """
    spark = docs.sparkSession
    named = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    names = sorted(tuple(r) for r in named.select("lang", "source").distinct().collect())
    if not names:
        return spark.createDataFrame([], "lang string, source string, part string, item string, value long, rank int")
    all_langs = sorted({lang for lang, _ in names})
    langs = np.array([all_langs.index(lang) for lang, _ in names])
    number = {name: i for i, name in enumerate(names)}

    def count(batches):
        base = TaskContext.get().partitionId() << 40
        for table in _blocks(batches):
            sources = np.array([number[x] for x in zip(table["lang"].to_pylist(), table["source"].to_pylist())])
            texts = table["text"].cast(pa.large_string()).combine_chunks()
            yield _counted(texts, sources, base, least_docs)
            base += len(texts)

    by_chunk = named.mapInArrow(count, "chunk string, found binary").repartition("chunk").sortWithinPartitions("chunk")
    by_term = by_chunk.mapInArrow(lambda batches: _with_terms(batches, langs, least_docs), "lang int, term string, found binary").repartition("lang", "term").sortWithinPartitions("lang", "term")
    with _large_batches(spark):
        kept = by_term.mapInArrow(lambda batches: _kept(batches, least_docs), "lang int, term string, total long, sources array<int>, counts array<long>")
        kept = stored(kept, "source-terms")

    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("total")).collect()
    distinct, in_lang = np.zeros(len(all_langs), np.int64), np.zeros(len(all_langs), np.int64)
    for r in sizes:
        distinct[r["lang"]], in_lang[r["lang"]] = r["terms"], r["total"]
    in_group = np.zeros(len(names), np.int64)
    for r in kept.select(F.explode(F.arrays_zip("sources", "counts")).alias("x")).groupBy("x.sources").agg(F.sum("x.counts").alias("n")).collect():
        in_group[r["sources"]] = r["n"]
    in_lang, in_group = in_lang + distinct, in_group + distinct[langs]

    def pairs(batches):
        sums = {}
        for batch in batches:
            lang_of = batch.column("lang").to_numpy()
            sizes = np.diff(batch.column("sources").offsets.to_numpy())
            row, group = np.repeat(np.arange(len(sizes)), sizes), batch.column("sources").flatten().to_numpy()
            n = batch.column("counts").flatten().to_numpy()
            for lang in np.unique(lang_of):
                members = np.flatnonzero(langs == lang)
                here = np.flatnonzero(lang_of == lang)
                of_lang = lang_of[row] == lang
                counts = np.zeros((len(here), len(members)), np.int64)
                counts[np.searchsorted(here, row[of_lang]), np.searchsorted(members, group[of_lang])] = n[of_lang]
                sums[lang] = sums.get(lang, 0) + _pair_sums(counts, in_group[members])
        for lang, table in sums.items():
            members = np.flatnonzero(langs == lang)
            a, b = np.meshgrid(members, members, indexing="ij")
            yield pa.RecordBatch.from_arrays([pa.array(c.ravel()) for c in (a, b, table)], ["group", "other", "value"])

    def more_used(batches):
        for batch in batches:
            sizes = np.diff(batch.column("sources").offsets.to_numpy())
            row, group = np.repeat(np.arange(len(sizes)), sizes), batch.column("sources").flatten().to_numpy().astype(np.int64)
            p = shares(batch.column("counts").flatten().to_numpy() + 1, in_group[group])
            lang = batch.column("lang").to_numpy()[row]
            q = shares(batch.column("total").to_numpy()[row] + 1, in_lang[lang])
            more = np.flatnonzero(p > q)
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[more]), batch.column("term").take(pa.array(row[more])), pa.array(divergence(p[more], q[more]))], ["group", "item", "value"]
            )

    groups = spark.createDataFrame([(i, *name) for i, name in enumerate(names)], "group long, lang string, source string")
    others = groups.select(F.col("group").alias("other"), "lang", F.col("source").alias("item"))
    compared = kept.mapInArrow(pairs, "group long, other long, value long").groupBy("group", "other").agg(F.sum("value").alias("value"))
    pair = groups.join(others, "lang").where("group <> other").join(compared, ["group", "other"], "left")
    pair = pair.select("group", "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    ranked = Window.partitionBy("group").orderBy(F.desc("value"), "item")
    term = kept.mapInArrow(more_used, "group long, item string, value long").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
    term = term.join(F.broadcast(groups), "group").withColumn("part", F.lit("term"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pair.withColumn("rank", F.row_number().over(ranked)).select(columns).unionByName(term.select(columns))
