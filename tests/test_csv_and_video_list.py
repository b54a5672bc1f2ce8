"""CSV files bring back what was written, and the video list keeps a person's edits."""

import json

from reviewlake.plans import videos
from reviewlake.sources import csv as csv_io

# Values made up to be hard for CSV files.
HARD = ['say "hi"', 'ends in "', "a,b", "two\nlines", "old\r\nlines", "lone\rreturn", " edge spaces ", "", None, "\\", 'a\\"b', "#1", "é😀", '"']
LIST = "keep string, category string, video_id string, title string, channel string, url string"
SEARCHES = "capture_seq bigint, query string, status int, captured_at timestamp, payload string"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_csv_round_trips(spark, tmp_path):
    df = spark.createDataFrame([(str(i), a, HARD[-i]) for i, a in enumerate(HARD)], "n string, a string, b string")
    assert csv_io.write_csv(df, f"{tmp_path}/x")
    assert rows_of(csv_io.read_csv(spark, f"{tmp_path}/x", df.schema)) == rows_of(df)
    assert csv_io.append_csv(df, f"{tmp_path}/x") and not csv_io.append_csv(df.limit(0), f"{tmp_path}/x")
    assert rows_of(csv_io.read_csv(spark, f"{tmp_path}/x", df.schema)) == rows_of(df.union(df))
    assert not csv_io.write_csv(df.limit(0), f"{tmp_path}/x")  # nothing is overwritten by nothing
    assert csv_io.read_csv(spark, f"{tmp_path}/x", df.schema).count() == 2 * len(HARD)
    csv_io.write_csv_with_bom(df, f"{tmp_path}/bom")
    assert all(p.read_bytes().startswith(b"\xef\xbb\xbf") for p in (tmp_path / "bom").glob("part-*") if p.stat().st_size)


def hits(*found):
    return json.dumps({"items": [{"id": {"videoId": v}, "snippet": {"title": t, "channelTitle": c}} for v, t, c in found]})


def test_list_keeps_edits(spark, tmp_path):
    line = ("NO", "jobs", "v1", HARD[0], None, "my own address")
    listed = spark.createDataFrame([line, line, ("yes", "jobs", "v1", "other title", "", "u")], LIST)
    searches = spark.createDataFrame(
        [
            (5, "pay", 200, None, hits(("v1", "x", "y"), ("v2", HARD[3], None), ("v3", "b", "c"))),
            (3, "work", 200, None, hits((None, "no id", "z"), ("v2", "first &amp; best", "d"))),
            (1, "lost", 403, None, hits(("v9", "x", "y"))),
            (2, "broken", 200, None, '{"items": ['),
        ],
        SEARCHES,
    )
    prefix = "https://www.youtube.com/watch?v="
    new = [("YES", "work", "v2", "first &amp; best", "d", prefix + "v2"), ("YES", "pay", "v3", "b", "c", prefix + "v3")]
    once = videos.updated_list(listed, searches)
    assert rows_of(once) == sorted([line, ("yes", "jobs", "v1", "other title", "", "u"), *new], key=repr)
    assert rows_of(videos.updated_list(listed, searches, after_seq=5)) == rows_of(listed.distinct())
    videos.write_list(once, f"{tmp_path}/list")
    edited = videos.read_list(spark, f"{tmp_path}/list")
    assert rows_of(edited) == rows_of(once) == rows_of(videos.updated_list(edited, searches))
