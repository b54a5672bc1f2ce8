"""Divergence of sources against plain loops, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reviewlake.llm import source_divergence
from reviewlake.llm.source_divergence import audit_sources

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def expected(rows, least_docs, top):
    counts, docs, occurring = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        occurring[lang].add(source)
    out = []
    for lang, sources in occurring.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def share(count):
            whole = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (whole + len(kept)) for t in kept}

        q = share(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: share(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            out += [(lang, s, "pair", o, -v, r) for r, (v, _, o) in enumerate(sorted(pairs), 1)]
            out += [(lang, s, "term", t, -v, r) for r, (v, _, t) in enumerate(sorted(terms)[:top], 1)]
    return sorted(out)


def found(df, **options):
    return sorted(map(tuple, audit_sources(df, "text", "lang", "source", **options).collect()))


@pytest.mark.parametrize("block, rows_at_once", [(1, "3"), (1 << 25, "16384")])
def test_matches_loops(spark, monkeypatch, block, rows_at_once):
    monkeypatch.setattr(source_divergence, "_BLOCK_BYTES", block)
    monkeypatch.setitem(source_divergence._BATCH, "spark.sql.execution.arrow.maxRecordsPerBatch", rows_at_once)
    rnd = random.Random(2)
    words = ["the", "The,", "(the)", "a/b/a", "É", "é", "naïve", "x1y", "ſ", "K", " ", "12", "--", "\x85", "😀"] + [f"w{chr(97 + i)}." for i in range(26)]
    rows = []
    for _ in range(150):
        text = "".join(rnd.choice(words) + rnd.choice([" ", "\n", "\t", "  ", "\x0b"]) for _ in range(rnd.choice([0, 1, 5, 40])))
        rows.append((text, rnd.choice(["en", "en", "de"]), rnd.choice("aaabcdé")))
    rows += [rows[0]] * 3 + [(None, "en", "a"), ("the the", None, "a"), ("the", "", None), ("the", None, ""), (None, "fr", "a"), (None, "fr", "b"), ("long " * 50000, "en", "z")]
    df = spark.createDataFrame([(*r, 1, 1) for r in rows], "text string, lang string, source string, term int, chunk int").repartition(3)
    assert found(df, least_docs=3, top=5) == expected(rows, 3, 5)


def test_no_texts(spark):
    assert found(spark.createDataFrame([], "text string, lang string, source string")) == []


def test_counts_from_many_texts_go_on_as_one_row():
    texts, sources, langs = pa.array(["The, b", "the b", "b"], pa.large_string()), np.array([0, 0, 2]), np.array([0, 0, 1])
    counted = [source_divergence._counted(texts, sources, 3 * i, 3) for i in range(10)]
    chunks = pa.Table.from_batches(counted).sort_by("chunk").combine_chunks()
    rows = [r for batch in source_divergence._with_terms(chunks.to_batches(), langs, 3) for r in batch.to_pylist()]
    assert sorted((r["lang"], r["term"]) for r in rows) == [(0, "b"), (0, "the"), (0, "the"), (1, "b")]
    found = [np.frombuffer(r["found"], source_divergence._MERGED) for r in rows]
    assert sorted((len(f), f["n"].sum()) for f in found) == [(3, 10), (3, 10), (3, 10), (3, 20)]
