"""Source mixing and WARC archives on made-up rows."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from reviewlake.llm.source_mix import capped_targets, min_cost_flow, mix_sources
from reviewlake.llm.warc import assemble_captures, read_records, write_captures


def test_targets_are_capped_and_shared_anew():
    got = capped_targets({"a": 10, "b": 100, "c": 1000}, {"a": 1, "b": 1, "c": 1}, 1110, 3)
    assert got == {"a": 30.0, "b": 300.0, "c": 780.0}


def test_flow_spreads_before_it_repeats():
    # "a" can only use the words it shares with "b", so "b" has to use its own.
    supply, edges = {"ab": 10, "b": 10}, {"ab": ["a", "b"], "b": ["b"]}
    assert min_cost_flow(supply, {"a": 10, "b": 10}, edges, 3) == {("ab", "a"): 10, ("b", "b"): 10}
    assert sum(min_cost_flow(supply, {"a": 100, "b": 100}, edges, 3).values()) == 60


def test_mix_meets_its_targets(spark):
    rows = [(i, ["abc"[i % 3]] if i % 5 else ["a", "b"], i % 17, "t") for i in range(600)]
    rows += [(None, [None], 5, "t"), (7, ["c"], None, "t"), (7, ["c"], 9, "t"), (7, ["c"], 9, "t"), (8, None, 3, "t"), (9, [None], 4, "t")]
    df = spark.createDataFrame(rows, "doc_id int, s array<string>, n int, target string")
    mixed = mix_sources(df, "doc_id", "s", "n", lambda names: range(1, len(names) + 1))
    got = mixed.collect()
    assert len(got) == len(rows) and set(mixed.columns) == {"doc_id", "s", "n", "source_size", "target", "taken"}
    assert all(0 <= r.taken <= 3 * (r.n or 0) for r in got)
    assert sum(r.taken for r in got) == pytest.approx(sum(r.n or 0 for r in got if r.s), abs=4)
    only_c = [r for r in got if r.s == ["c"]]
    assert sum(r.taken for r in only_c) == pytest.approx(only_c[0].target, abs=1)
    again = mix_sources(df.repartition(5), "doc_id", "s", "n", lambda names: range(1, len(names) + 1))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, got))
    assert mix_sources(df.limit(0), "doc_id", "s", "n", lambda names: []).count() == 0


def test_archives_round_trip(spark, tmp_path):
    odd = "line\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nend\r\n"
    pages = [(1, "http://a/x?y", odd), (2, "http://a/2", "é"), (3, None, None), (4, "u", ""), (5, "u", "é"), (9, "u", "é"), (2, "http://a/2", "é"), (None, "u", odd), (6, "u", "a" * 70000)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id int, url string, html string, digest string")
    write_captures(df.repartition(3), str(tmp_path / "w"), "page_id", "url", "html", date="2024-01-01T00:00:00Z")
    captures = assemble_captures(read_records(spark, str(tmp_path / "w")))
    got = [
        (r.note.partition(": ")[2].strip() or None, r.response.type, bytes(r.response.payload), r.response.payload_digest)
        for r in captures.withColumn("note", F.col("metadata.payload").cast("string")).collect()
    ]
    first = {odd: 1, "é": 2, "": 3, "a" * 70000: 6}
    want = []
    for i, _, html in pages:
        body = (html or "").encode()
        response = first[html or ""] == i
        want.append((None if i is None else str(i), "response" if response else "revisit", body if response else b"", base64.b32encode(hashlib.sha1(body).digest()).decode()))
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert all(r.request and r.metadata for r in captures.collect())


def test_no_pages(spark, tmp_path):
    df = spark.createDataFrame([], "page_id int, url string, html string")
    write_captures(df, str(tmp_path / "w"), "page_id", "url", "html", date="2024-01-01T00:00:00Z")
    assert assemble_captures(read_records(spark, str(tmp_path / "w"))).count() == 0
