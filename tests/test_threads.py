"""Thread flattening: the worked example, defaults, quarantine reasons, deep trees."""

import json

from pyspark.sql import functions as F

from reviewlake.plans import threads
from reviewlake.sources import threads as th

SCHEMA = "capture_seq bigint, thread_url string, status int, captured_at timestamp, payload string"

# A small made-up thread: post p1, comment c1 with reply c2, a "more" stub, comment c3.
EXAMPLE = [
    {"data": {"children": [{"data": {
        "id": "p1", "title": "Life at Acme?", "subreddit": "jobs", "author": "op",
        "created_utc": 1700000000.0, "score": 12, "upvote_ratio": 0.9, "num_comments": 7,
        "selftext": "Curious.", "url": "https://example.com/p1", "permalink": "/r/jobs/p1/"}}]}},
    {"data": {"children": [
        {"kind": "t1", "data": {
            "id": "c1", "body": "Good pay.", "author": "u1", "score": 3, "created_utc": 1700000060,
            "parent_id": "t3_p1", "is_submitter": False, "permalink": "/r/jobs/p1/c1/",
            "replies": {"data": {"children": [
                {"kind": "t1", "data": {"id": "c2", "body": "[removed]", "parent_id": "t1_c1", "replies": ""}}]}}}},
        {"kind": "more", "data": {}},
        {"kind": "t1", "data": {"id": "c3", "parent_id": "t3_p1", "author": None}}]}},
]


def caps(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_worked_example(spark):
    df = caps(spark, [(1, "u", 200, None, json.dumps(EXAMPLE))])
    rows = th.thread_rows_from(th.walk_captures(df)).orderBy("pos").collect()
    assert [r.type for r in rows] == ["post", "comment", "comment", "comment"]
    assert all(r.author == "op" for r in rows)
    assert rows[0].created_utc == "2023-11-14 22:13:20"
    assert rows[0].comment_created_utc == "" and rows[0].comment_score is None
    assert rows[2].comment_body == "[removed]" and rows[2].comment_author == "[deleted]"
    c3 = rows[3]
    assert (c3.comment_body, c3.comment_author, c3.comment_score, c3.created_utc) == (
        "[deleted]", None, 0, "1970-01-01 00:00:00")
    assert c3.score is None and c3.selftext == "" and c3.is_submitter is False
    assert rows[1].permalink == "https://reddit.com/r/jobs/p1/c1/"


def test_bad_captures_are_quarantined_with_reasons(spark):
    no_kind = json.loads(json.dumps(EXAMPLE))
    del no_kind[1]["data"]["children"][0]["data"]["replies"]["data"]["children"][0]["kind"]
    null_title = json.loads(json.dumps(EXAMPLE))
    null_title[0]["data"]["children"][0]["data"]["title"] = None
    rows = [
        (1, "a", 200, None, json.dumps(no_kind)),
        (2, "b", 200, None, json.dumps(EXAMPLE)[:-5]),
        (3, "c", 404, None, "{}"),
        (4, "d", None, None, None),
        (5, "e", 200, None, json.dumps(null_title)),
        (6, "f", 200, None, json.dumps(EXAMPLE)),
    ]
    df = caps(spark, rows)
    out = {r.capture_seq: (r.rows, r.succeeded, r.reason) for r in threads.outcomes_of(df, th.walk_captures(df)).collect()}
    assert out == {
        1: (0, False, "bad_node"), 2: (0, False, "parse"), 3: (0, False, "http"),
        4: (0, False, "network"), 5: (0, False, "bad_node"), 6: (4, True, None),
    }


def test_deep_reply_chain_in_preorder(spark):
    depth = 600
    node = {"kind": "t1", "data": {"id": f"c{depth}", "created_utc": 1, "replies": ""}}
    for i in range(depth - 1, 0, -1):
        node = {"kind": "t1", "data": {"id": f"c{i}", "created_utc": 1, "replies": {"data": {"children": [node]}}}}
    doc = [EXAMPLE[0], {"data": {"children": [node]}}]
    df = caps(spark, [(1, "u", 200, None, json.dumps(doc))])
    walked = th.walk_captures(df).where(F.col("type") == "comment")
    got = walked.orderBy("pos").select("comment_id", "depth").collect()
    assert len(got) == depth
    assert [r.comment_id for r in got[:3]] == ["c1", "c2", "c3"]
    assert got[-1].depth == depth
