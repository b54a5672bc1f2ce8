"""Queries that have reference SQL agree with it (DuckDB over the same tables)."""

import math
import os

import duckdb
import pytest

from reviewlake.plans import captures, star_reviews, threads, videos

CASES = {
    "thread_endpoints": (threads.thread_endpoints, threads.THREAD_ENDPOINTS_SQL),
    "next_page_urls": (star_reviews.next_page_urls, star_reviews.NEXT_PAGE_URLS_SQL),
    "curation_coverage": (videos.curation_coverage, videos.CURATION_COVERAGE_SQL),
    "crawl_gaps": (captures.crawl_gaps, captures.CRAWL_GAPS_SQL),
    "late_captures": (captures.late_captures, captures.LATE_CAPTURES_SQL),
}

TABLES = [
    "thread_captures", "video_search_captures", "video_comment_pages", "approved_videos",
    "pros_cons_pages", "star_review_pages", "answer_pages",
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, which):
    root = os.path.join(data_dir, which)
    query, sql = CASES[name]
    got = sorted((tuple(_norm(v) for v in r) for r in query(spark, root).collect()), key=repr)
    assert got == _duck(root, sql)
