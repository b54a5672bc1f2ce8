"""Discussion-thread captures -> one post row plus one row per comment.

A thread payload is a two-element JSON listing: ``[0].data.children[0].data`` is
the post and ``[1].data.children`` holds the comment tree, where each ``t1``
node may carry a nested ``replies`` listing.  Reply chains can be hundreds of
levels deep, which no ``StructType`` can describe, so each payload is walked once
by a small Python helper (iterative, pre-order) inside ``mapInPandas``.  Status
and HTTP checks, defaults that need no JSON knowledge, formatting and all
aggregation stay in Spark.

Rules for one capture:

* unusable (quarantined, no rows) when the payload is not valid JSON or not a
  two-element listing (``parse``), or when any visited comment node has no
  ``kind``, a ``t1`` node has a JSON-null ``created_utc``, or the post title is
  JSON null (``bad_node``);
* rows: the post at ``pos`` 0, then every ``t1`` node in pre-order; nodes of
  other kinds are skipped together with their subtrees;
* absent keys take defaults, JSON nulls stay NULL.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import text as tx
from reviewlake.session import spread

PERMALINK_PREFIX = "https://reddit.com"

# Output of the Python walk; ``reason`` is set (and ``pos`` NULL) for an unusable capture.
WALK_SCHEMA = (
    "capture_seq bigint, pos int, depth int, reason string, type string, post_id string, "
    "title string, subreddit string, author string, created_epoch double, score bigint, "
    "upvote_ratio double, num_comments bigint, selftext string, comment_id string, "
    "comment_author string, comment_body string, comment_score bigint, "
    "is_submitter boolean, parent_id string, permalink_path string, url string"
)
_TYPES = {f.strip().split(" ")[0]: f.strip().split(" ")[1] for f in WALK_SCHEMA.split(",")}
_COLUMNS = list(_TYPES)

_ABSENT = object()


class _BadNode(Exception):
    pass


def _number(v, kind):
    if v is None or isinstance(v, (dict, list)):
        return None
    try:
        x = float(v)
    except (TypeError, ValueError):
        return None
    if not math.isfinite(x):
        return None
    return int(x) if kind is int else x


def _text(v):
    if v is None:
        return None
    if not isinstance(v, str):
        return json.dumps(v)
    # Half of a surrogate pair can't be written in UTF-8; it becomes the replacement character.
    return v if v.isascii() else v.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


_BLANKS = re.compile(r"[ \t\n\r]*")
_read_value = json.JSONDecoder().raw_decode


def _loads(text: str):
    """``json.loads`` for any depth: it gives up on threads some 2,000 replies deep, which are
    then read with the open objects and lists on a stack."""
    try:
        return json.loads(text)
    except RecursionError:
        pass

    def skip(i):
        return _BLANKS.match(text, i).end()

    def read_key(i):
        if text[i : i + 1] != '"':
            raise ValueError(f"no key at {i}")
        key, i = _read_value(text, i)
        i = skip(i)
        if text[i : i + 1] != ":":
            raise ValueError(f"no colon at {i}")
        return key, skip(i + 1)

    stack: list[list] = []  # open containers, each with the key that waits for its value
    i = skip(0)
    while True:
        mark = text[i : i + 1]
        if mark == "{" or mark == "[":
            value, i = ({}, "}") if mark == "{" else ([], "]"), skip(i + 1)
            value, close = value
            if text[i : i + 1] != close:
                stack.append([value, None])
                if mark == "{":
                    stack[-1][1], i = read_key(i)
                continue
            i += 1
        else:
            value, i = _read_value(text, i)
        while True:  # put the value in its container, and close those that end here
            i = skip(i)
            if not stack:
                if i < len(text):
                    raise ValueError(f"more text at {i}")
                return value
            held, key = stack[-1]
            is_list = isinstance(held, list)
            if is_list:
                held.append(value)
            else:
                held[key] = value
            mark = text[i : i + 1]
            if mark == ",":
                i = skip(i + 1)
                if not is_list:
                    stack[-1][1], i = read_key(i)
                break
            if mark != ("]" if is_list else "}"):
                raise ValueError(f"neither comma nor end at {i}")
            value, i = stack.pop()[0], i + 1


def _get(d: dict, key, default):
    """Default for an absent key; JSON null stays None."""
    return d.get(key, default) if key in d else default


def walk_thread(capture_seq: int, payload: str | None) -> list[tuple]:
    """Rows of one thread capture, or a single quarantine row with a reason."""

    def failed(reason):
        row = dict.fromkeys(_COLUMNS)
        row["capture_seq"], row["reason"] = capture_seq, reason
        return [tuple(row[c] for c in _COLUMNS)]

    try:
        doc = _loads(payload) if payload is not None else None
    except ValueError:
        return failed("parse")
    if not (isinstance(doc, list) and len(doc) == 2):
        return failed("parse")
    try:
        post = doc[0]["data"]["children"][0]["data"]
        top = doc[1]["data"]["children"]
    except (KeyError, IndexError, TypeError):
        return failed("parse")
    if not isinstance(post, dict) or not isinstance(top, list):
        return failed("parse")
    if "title" in post and post["title"] is None:
        return failed("bad_node")

    post_id = _text(_get(post, "id", ""))
    title = _text(_get(post, "title", ""))
    subreddit = _text(_get(post, "subreddit", ""))
    author = _text(_get(post, "author", "[deleted]"))
    rows = [
        (
            capture_seq, 0, 0, None, "post", post_id, title, subreddit, author,
            _number(_get(post, "created_utc", 0), float),
            _number(_get(post, "score", 0), int),
            _number(_get(post, "upvote_ratio", 0), float),
            _number(_get(post, "num_comments", 0), int),
            _text(_get(post, "selftext", "")),
            "", "", "", None, None, "",
            _text(_get(post, "permalink", "")),
            _text(_get(post, "url", "")),
        )
    ]
    try:
        stack = [(iter(top), 1)]
        while stack:
            children, depth = stack[-1]
            node = next(children, _ABSENT)
            if node is _ABSENT:
                stack.pop()
                continue
            if not isinstance(node, dict) or "kind" not in node:
                raise _BadNode
            if node["kind"] != "t1":
                continue
            data = node.get("data")
            if not isinstance(data, dict):
                raise _BadNode
            if "created_utc" in data and data["created_utc"] is None:
                raise _BadNode
            rows.append(
                (
                    capture_seq, len(rows), depth, None, "comment", post_id, title, subreddit,
                    author,
                    _number(_get(data, "created_utc", 0), float),
                    None, None, None, "",
                    _text(_get(data, "id", "")),
                    _text(_get(data, "author", "[deleted]")),
                    _text(_get(data, "body", "[deleted]")),
                    _number(_get(data, "score", 0), int),
                    _get(data, "is_submitter", False),
                    _text(_get(data, "parent_id", "")),
                    _text(_get(data, "permalink", "")),
                    "",
                )
            )
            replies = data.get("replies")
            if isinstance(replies, dict):
                nested = replies.get("data", {}).get("children")
                if not isinstance(nested, list):
                    raise _BadNode
                stack.append((iter(nested), depth + 1))
    except (_BadNode, AttributeError):
        return failed("bad_node")
    return rows


def _walk_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    chunk: list[tuple] = []
    for pdf in batches:
        for seq, payload in zip(pdf["capture_seq"], pdf["payload"]):
            chunk.extend(walk_thread(int(seq), payload))
            if len(chunk) >= 4096:
                yield _typed(chunk)
                chunk = []
    if chunk:
        yield _typed(chunk)


def _typed(chunk: list[tuple]) -> pd.DataFrame:
    from reviewlake.sources.pages import typed_frame

    return typed_frame([dict(zip(_COLUMNS, row)) for row in chunk], _TYPES)


ROW_COLUMNS = [
    "capture_seq", "pos", "type", "post_id", "title", "subreddit", "author", "created_utc",
    "score", "upvote_ratio", "num_comments", "selftext", "comment_id", "comment_author",
    "comment_created_utc", "comment_body", "comment_score", "is_submitter", "parent_id",
    "permalink", "url",
]


def walk_captures(captures: DataFrame) -> DataFrame:
    """One row per output row or per unusable capture, for every capture.

    Columns: those of :data:`ROW_COLUMNS` plus ``depth`` (0 for the post, 1 for
    top-level comments) and ``reason`` (NULL on output rows).
    Failed fetches get ``network`` (no status) or ``http`` (status other than
    200) without being parsed.
    """
    caps = captures.select("capture_seq", "thread_url", "status", "payload")
    ok = caps.where(F.col("status") == 200)
    walked = spread(ok.select("capture_seq", "payload"), "capture_seq").mapInPandas(_walk_batches, WALK_SCHEMA)
    created = tx.format_epoch(F.col("created_epoch"))
    rows = walked.select(
        "capture_seq", "pos", "depth", "reason", "type", "post_id", "title", "subreddit",
        "author", created.alias("created_utc"), "score", "upvote_ratio", "num_comments",
        "selftext", "comment_id", "comment_author",
        F.when(F.col("type") == "comment", created)
        .when(F.col("type") == "post", F.lit(""))
        .alias("comment_created_utc"),
        "comment_body", "comment_score", "is_submitter", "parent_id",
        tx.absolute_url(PERMALINK_PREFIX, F.col("permalink_path")).alias("permalink"),
        "url",
    )
    failed = caps.where(F.col("status").isNull() | (F.col("status") != 200)).select(
        "capture_seq",
        F.when(F.col("status").isNull(), "network").otherwise("http").alias("reason"),
    )
    failed_rows = failed.select(
        *[
            F.col(c) if c in ("capture_seq", "reason") else F.lit(None).alias(c)
            for c in rows.columns
        ]
    )
    return rows.unionByName(failed_rows.select(*rows.columns))


def thread_rows_from(walked: DataFrame) -> DataFrame:
    return walked.where(F.col("reason").isNull()).select(*ROW_COLUMNS)
