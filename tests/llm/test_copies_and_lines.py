"""Exact copies and repeated lines against plain Python, on made-up rows."""

import hashlib
import random
import uuid

import pytest

from reviewlake.llm.exact_dedup import DigestIndex, exact_copies
from reviewlake.llm.line_dedup import dedup_lines

DOCS = "doc_id long, text string, digest string, row string, lines int, id string"


def rows_of(texts):
    return [(i, t, "x", "y", 1, "z") for i, t in texts]


def lower(s):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in s)


def test_exact_copies_match_plain_python(spark, blanks):
    texts = [(5, "a b"), (2, "a  b"), (9, "a\tb\n"), (3, "ab"), (4, None), (1, ""), (7, " \n"), (6, "É"), (8, "é"), (10, "a b"), (10, "a b"), (None, "only")]
    got = exact_copies(spark.createDataFrame(rows_of(texts), DOCS), "doc_id", "text").collect()
    norm = lambda t: "".join(c for c in t or "" if c not in blanks)
    assert len(got) == len(texts)
    for key in {norm(t) for _, t in texts}:
        group = [(i, t or "") for i, t in texts if norm(t) == key]
        best = min(group, key=lambda x: (-len(x[1]), x[0] is None, x[0]))[0]
        mine = [r for r in got if r.digest == hashlib.sha256(key.encode()).hexdigest()]
        assert len(mine) == len(group) and {r.keep_id for r in mine} == {best} and {r.group_size for r in mine} == {len(group)}
        assert [r.id for r in mine if r.kept] == [best]


def test_index_remembers_earlier_batches(spark):
    index = DigestIndex(spark, f"digests_{uuid.uuid4().hex}", 2)
    try:
        first = spark.createDataFrame([(5, "one"), (6, "two")], "doc_id long, text string")
        second = spark.createDataFrame([(1, "o n e, longer"), (2, "on e"), (3, "three")], "doc_id long, text string")
        assert {(r.id, r.keep_id, r.kept) for r in index.add(first, "doc_id", "text").collect()} == {(5, 5, True), (6, 6, True)}
        assert {(r.id, r.keep_id, r.kept) for r in index.add(second, "doc_id", "text").collect()} == {(1, 1, True), (2, 5, False), (3, 3, True)}
        again = index.add(second, "doc_id", "text").collect()  # as after a failure
        assert {(r.id, r.keep_id, r.kept) for r in again} == {(1, 1, True), (2, 5, False), (3, 3, True)}
        longer = spark.createDataFrame([(5, "one"), (7, "o n e")], "doc_id long, text string")
        assert {(r.id, r.keep_id, r.kept) for r in index.add(longer, "doc_id", "text").collect()} == {(5, 5, True), (7, 5, False)}
        assert spark.table(index.table).count() == 4
    finally:
        index.drop()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert exact_copies(empty, "doc_id", "text").count() == 0
    assert dedup_lines(empty, "doc_id", "text", counts=True).count() == 0


def lines_by_hand(texts, blanks, least=10):
    key = lambda x: lower(x.strip(blanks))
    order = lambda i: (i is None, i or 0)
    holders = {}
    for i, t in texts:
        for x in (t or "").split("\n"):
            if len(key(x)) >= least:
                holders.setdefault(key(x), set()).add(order(i))
    out = []
    for i, t in texts:
        x = (t or "").split("\n")
        kept = [y for y in x if not (len(holders.get(key(y), ())) > 1 and min(holders[key(y)]) != order(i))]
        out.append((i, "\n".join(kept), len(x), len(x) - len(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_lines_match_plain_python(spark, blanks, seed):
    rnd = random.Random(seed)
    pool = [f"line number {k} of the pool" for k in range(30)] + ["short", "", "  ", "ÄÖÜ line with UPPER letters", "äöü line with upper letters", "a\x0bb c d e f g h"]
    texts = [(rnd.choice([None, *range(60)]) if rnd.random() < 0.2 else 100 + k, "\n".join(rnd.choice([str.upper, str, lambda s: f" {s}\t\r"])(rnd.choice(pool)) for _ in range(rnd.randint(0, 9)))) for k in range(80)]
    texts += [(1, None), (2, ""), (3, "line number 1 of the pool\n" * 400), (3, "x"), texts[0], texts[0]]
    df = spark.createDataFrame(rows_of(texts), DOCS).repartition(7)
    got = dedup_lines(df, "doc_id", "text", counts=True)
    assert got.columns == [*df.columns, "n_lines", "n_dropped"]
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()), key=repr) == lines_by_hand(texts, blanks)
