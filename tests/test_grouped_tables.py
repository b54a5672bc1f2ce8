"""Tables updated group by group: files of untouched buckets stay, reruns change nothing; captures out of order."""

import glob
import os
import tempfile
from datetime import datetime, timedelta

import pytest

from reviewlake import cli
from reviewlake.plans import threads
from reviewlake.plans.corpus import changed_reviews, read_corpus, review_corpus, source_part, update_corpus
from reviewlake.sources.tables import SCHEMAS, read_table

ROWS = "grp string, n int"


def rows_of(df):
    return sorted(map(repr, df.collect()))


def thread(seq, post, comments, at=0, status=200):
    node = lambda c: '{"kind": "t1", "data": {"id": "%s", "body": "comment %s of capture %d", "created_utc": 1}}' % (c, c, seq)
    payload = '[{"data": {"children": [{"kind": "t3", "data": {"id": "%s", "title": "t"}}]}}, {"data": {"children": [%s]}}]' % (post, ", ".join(map(node, comments)))
    return seq, f"https://example.test/{post}", status, datetime(2024, 1, 1) + timedelta(minutes=at), payload if status == 200 else None


def captures(spark, rows):
    columns = ["capture_seq", "thread_url", "status", "captured_at", "payload"]
    return spark.createDataFrame([tuple(dict(zip(columns, r))[f] for f in SCHEMAS["thread_captures"].names) for r in rows], SCHEMAS["thread_captures"])


def test_thread_items_and_corpus_follow_new_captures(spark):
    """The later capture of a thread replaces its comments and keeps those that it lacks."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = [thread(1, "p1", "ab"), thread(2, "p2", "c"), thread(3, "p9", "", status=404)], [thread(4, "p1", "bd")]
    approved = spark.createDataFrame([], SCHEMAS["approved_videos"])
    for part in (first, second, second, first):
        threads.merge_thread_items(spark, f"{path}/items", captures(spark, part), buckets=2)
        written = update_corpus(spark, f"{path}/corpus", {"thread_captures": captures(spark, part)}, approved, buckets=2)
    assert written == {"thread_captures": []}
    items = {(r.item_id, r.capture_seq, r.captures_seen) for r in threads.thread_items(spark, f"{path}/items").collect()}
    assert items == {("p1", 4, 2), ("a", 1, 1), ("b", 4, 2), ("d", 4, 1), ("p2", 2, 1), ("c", 2, 1)}
    texts = {r.review_id: r.text for r in read_corpus(spark, f"{path}/corpus").collect()}
    assert texts["thread:b"] == "comment b of capture 4" and texts["thread:a"] == "comment a of capture 1" and len(texts) == 6


def test_commands_merge_new_captures(spark, odd, capsys):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for command, path in [("merge-threads", "threads"), ("update-corpus", "corpus")]:
        cli.main([command, "--captures", odd, "--out", out, "--buckets", "2"])
    assert "thread_captures: 2 buckets written" in capsys.readouterr().out
    assert threads.thread_items(spark, f"{out}/threads").count() == threads.thread_upsert(spark, odd).count()
    assert rows_of(read_corpus(spark, f"{out}/corpus")) == rows_of(review_corpus(spark, odd))


def test_reviews_come_from_parsed_pages(spark, odd, tmp_path):
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    for table in ("star_review_pages", "pros_cons_pages", "answer_pages"):
        pages = read_table(spark, odd, table)
        _, reviews = changed_reviews(table, pages, str(tmp_path / table), None, buckets=2)
        expected = source_part(table, pages)
        assert "MapInPandas" in plan(expected) and "MapInPandas" not in plan(reviews)
        assert rows_of(reviews.drop("grp")) == rows_of(expected)


def test_comments_appear_once_their_video_is_approved(spark, odd, tmp_path):
    """Pages may be merged before their video is on the list: merging them again adds its comments."""
    approved, pages = read_table(spark, odd, "approved_videos"), {"video_comment_pages": read_table(spark, odd, "video_comment_pages")}
    update_corpus(spark, str(tmp_path), pages, approved.limit(0), buckets=2)
    assert read_corpus(spark, str(tmp_path)).isEmpty()
    update_corpus(spark, str(tmp_path), pages, approved, buckets=2)
    assert rows_of(read_corpus(spark, str(tmp_path))) == rows_of(source_part("video_comment_pages", pages["video_comment_pages"], approved)) != []
