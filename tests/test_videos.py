"""Video comment quota, page rules and funnel against a plain-Python walk."""

import json
import random

from reviewlake.plans import videos

PAGES = "capture_seq bigint, video_id string, page_no int, page_token string, status int, captured_at timestamp, payload string"


def payload(texts):
    items = [
        {"snippet": {"topLevelComment": {"snippet": {"textDisplay": t, "authorDisplayName": "a", "publishedAt": "2024-01-01T00:00:00Z", "likeCount": 1}}}}
        for t in texts
    ]
    return json.dumps({"items": items})


def brute(pages, approved, quota, min_words):
    rows, funnel = [], {}
    for v in sorted(set(approved)):
        caps = sorted((p for p in pages if p[1] == v), key=lambda p: p[0])
        saved = scraped = 0
        k, done = 1, False
        while not done:
            good = [p for p in caps if p[2] == k and p[4] == 200 and p[6] is not None and _ok(p[6])]
            if not good:
                break
            for i, it in enumerate(json.loads(good[0][6])["items"]):
                text = it["snippet"]["topLevelComment"]["snippet"]["textDisplay"] or "None"
                scraped += 1
                if len(text.split()) >= min_words:
                    saved += 1
                    rows.append((v, k, i, text))
                    if saved == quota:
                        done = True
                        break
            k += 1
        funnel[v] = (scraped, scraped - saved, saved)
    return sorted(rows), funnel


def _ok(s):
    try:
        json.loads(s)
        return True
    except ValueError:
        return False


def test_quota_and_funnel_small_example(spark):
    # quota 2: valid, junk, valid, junk, valid -> examined 3, junk 1, saved 2
    pages = [(1, "v1", 1, None, 200, None, payload(["one two three four five", "junk", "a b c d e f", "x", "a b c d e"]))]
    df = spark.createDataFrame(pages, PAGES)
    approved = spark.createDataFrame([("v1",), ("v2",)], "video_id string")
    got = {r.video_id: (r.scraped, r.junk_removed, r.saved) for r in videos.funnel_of(df, approved, quota=2).collect()}
    assert got == {"v1": (3, 1, 2), "v2": (0, 0, 0)}


def test_random_pages_match_plain_walk(spark):
    rnd = random.Random(7)
    words = ["good", "bad", "pay", "boss", "late", "🙂", ""]
    pages, seq = [], 0
    for v in ["a", "b", "c", "d"]:
        for page in range(1, rnd.randint(2, 9)):
            for _ in range(rnd.choice([1, 1, 2])):
                seq += rnd.randint(1, 5)
                status = rnd.choice([200, 200, 200, 200, 403, None])
                body = payload([" ".join(rnd.choice(words) for _ in range(rnd.randint(0, 8))) for _ in range(rnd.randint(0, 6))])
                if rnd.random() < 0.1:
                    body = body[:-3]
                pages.append((seq, v, page, None, status, None, body if status else None))
    approved = ["a", "b", "c", "e", "a"]
    exp_rows, exp_funnel = brute(pages, approved, quota=7, min_words=3)
    df = spark.createDataFrame(pages, PAGES).repartition(3)
    appr = spark.createDataFrame([(v,) for v in approved], "video_id string")
    got = sorted(
        (r.video_id, r.page_no, r.pos, r.full_text)
        for r in videos.collect_comments(df, appr, quota=7, min_words=3).collect()
    )
    assert got == exp_rows
    funnel = {r.video_id: (r.scraped, r.junk_removed, r.saved) for r in videos.funnel_of(df, appr, quota=7, min_words=3).collect()}
    assert funnel == exp_funnel


def test_payloads_are_not_broadcast(spark, capsys):
    pages = spark.createDataFrame([(1, "{}")], "capture_seq long, payload string")
    plan = spark.createDataFrame([(1, "v", 1, 0, 0, False)], "capture_seq long, video_id string, page_no int, n_items int, need int, is_stop boolean")
    capsys.readouterr()
    videos.taken_comments(pages, plan).explain()
    shown = capsys.readouterr().out
    assert "ShuffledHashJoin" in shown and "Broadcast" not in shown


def test_only_texts_are_read_to_count_comments(spark, capsys):
    pages = spark.createDataFrame([("v", 1, 1, 200, "{}")], "video_id string, page_no int, capture_seq long, status int, payload string")
    capsys.readouterr()
    videos.page_summaries(pages).explain("extended")
    plan = capsys.readouterr().out
    assert "textDisplay" in plan and "authorDisplayName" not in plan.split("== Optimized")[1]
