"""Video search hits, curated comments with a per-video quota, and their reports.

Comment pages are read in page order from each page's earliest usable capture
(status 200, valid JSON); a page without one ends its video.  Only comments of
at least ``min_words`` words count towards the ``quota`` per video.

Scale design of the quota: every payload is parsed once, map-side, into a narrow
summary row ``(video_id, page_no, capture_seq, n_items, n_valid)`` with no
shuffle.  Page choice, the first missing page and the quota cut-off are then
planned on those summaries only: the pages that can contribute are the first
``quota`` pages with a valid comment (a per-group top-k, limited map-side before
the shuffle), so the hottest video costs ``quota`` rows per map task.  Items are
exploded only from the captures the plan keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions import text as tx
from reviewlake.operators.ordering import first_per_key, top_n_per_group
from reviewlake.session import cut_lineage, tune
from reviewlake.sources import csv as csv_io
from reviewlake.sources import payloads as pl
from reviewlake.sources.tables import LOOKUP_MAX_ROWS, read_table

QUOTA = 200
MIN_WORDS = 5
SEARCH_HITS_PER_QUERY = 10
WATCH_URL_PREFIX = "https://www.youtube.com/watch?v="
#: Columns of the video list, and their headers in the file that is edited by hand.
LIST_HEADERS = {"keep": "Keep?", "category": "Category", "video_id": "Video_ID", "title": "Title", "channel": "Channel", "url": "URL"}


def _comment_text(snippet):
    return F.coalesce(snippet["textDisplay"], F.lit("None"))


def page_summaries(pages: DataFrame, min_words: int = MIN_WORDS, keep: list[str] = ()) -> DataFrame:
    """One narrow row per capture: usable flag, item count and valid-item count, and the columns in ``keep``."""
    parsed = pl.parse(F.col("payload"), pl.COMMENT_TEXTS)
    p = pages.select("video_id", "page_no", "capture_seq", "status", "payload", parsed.alias("j"))
    items = F.coalesce(F.col("j.items"), F.array())

    def is_valid(x):
        return tx.has_words(_comment_text(x["snippet"]["topLevelComment"]["snippet"]), min_words)

    return p.select(
        "video_id",
        "page_no",
        "capture_seq",
        "status",
        ((F.col("status") == 200) & pl.parses(F.col("payload"))).alias("usable"),
        F.size(items).alias("n_items"),
        F.size(F.filter(items, is_valid)).alias("n_valid"),
        *keep,
    )


def approved_ids(approved: DataFrame) -> DataFrame:
    """Distinct listed video ids; the keep column is not read."""
    return approved.select("video_id").where(F.col("video_id").isNotNull()).distinct()


def readable_pages(summaries: DataFrame, approved: DataFrame) -> DataFrame:
    """Pages read for approved videos: each page's earliest usable capture, for
    pages 1, 2, ... up to (not including) the first page without one.

    The chosen summaries are read several times, so they are fixed first: payloads are parsed
    once for them."""
    usable = summaries.where("usable").select(
        "video_id", "page_no", "capture_seq", "n_items", "n_valid"
    )
    chosen = first_per_key(usable, ["video_id", "page_no"], ["capture_seq"])
    chosen = cut_lineage(chosen.join(approved, "video_id", "left_semi"))
    keys = chosen.select("video_id", "page_no")
    holes = keys.select("video_id", (F.col("page_no") + 1).alias("page_no")).join(
        keys, ["video_id", "page_no"], "left_anti"
    )
    first_hole = holes.groupBy("video_id").agg(F.min("page_no").alias("hole"))
    lowest = keys.groupBy("video_id").agg(F.min("page_no").alias("lowest"))
    end = lowest.join(first_hole, "video_id").select(
        "video_id",
        F.when(F.col("lowest") > 1, F.lit(1)).otherwise(F.col("hole")).alias("end_page"),
    )
    return chosen.join(end, "video_id").where(F.col("page_no") < F.col("end_page")).drop("end_page")


def quota_plan(readable: DataFrame, quota: int = QUOTA) -> DataFrame:
    """Readable pages that contribute saved comments, with how many each gives.

    ``need`` valid comments are taken from the page; ``is_stop`` marks the page
    on which the quota is reached.
    """
    contributing = readable.where(F.col("n_valid") > 0)
    first = top_n_per_group(contributing, ["video_id"], ["page_no"], quota)
    before_w = W.partitionBy("video_id").orderBy("page_no").rowsBetween(W.unboundedPreceding, -1)
    return (
        first.withColumn("before", F.coalesce(F.sum("n_valid").over(before_w), F.lit(0)))
        .where(F.col("before") < quota)
        .withColumn("need", F.least(F.col("n_valid"), F.lit(quota) - F.col("before")))
        .withColumn("is_stop", F.col("before") + F.col("n_valid") >= quota)
    )


def taken_comments(pages: DataFrame, plan: DataFrame, min_words: int = MIN_WORDS, join: str = "shuffle_hash") -> DataFrame:
    """Per planned capture: the taken valid items and how many items were examined.  ``join`` is the
    way in which ``plan`` meets the pages."""
    # Payloads unpack to many times their file size, so they must not be broadcast.
    planned = plan.select("capture_seq", "video_id", "page_no", "n_items", "need", "is_stop")
    joined = pages.select("capture_seq", "payload").join(planned.hint(join), "capture_seq")
    items = F.coalesce(pl.parse(F.col("payload"), pl.COMMENT_PAGE)["items"], F.array())
    indexed = F.transform(
        items,
        lambda x, i: F.struct(
            i.alias("pos"), x["snippet"]["topLevelComment"]["snippet"].alias("s")
        ),
    )
    valid = F.filter(indexed, lambda e: tx.has_words(_comment_text(e["s"]), min_words))
    taken = F.slice(valid, 1, F.col("need"))
    return joined.select(
        "capture_seq",
        "video_id",
        "page_no",
        taken.alias("taken"),
        F.when(F.col("is_stop"), F.element_at(taken, -1)["pos"] + 1)
        .otherwise(F.col("n_items"))
        .alias("examined"),
        "is_stop",
    )


def comments_of(taken: DataFrame) -> DataFrame:
    # Spark would read each payload once more to see whether a plain explode has rows.
    e = F.explode_outer("taken").alias("e")
    return taken.select("video_id", "page_no", e).where(F.col("e").isNotNull()).select(
        "video_id",
        "page_no",
        F.col("e.pos").cast("int").alias("pos"),
        F.col("e.s.authorDisplayName").alias("author"),
        F.col("e.s.publishedAt").alias("date"),
        F.col("e.s.likeCount").try_cast("double").cast("long").alias("likes"),
        _comment_text(F.col("e.s")).alias("full_text"),
    )


def collect_comments(
    pages: DataFrame, approved: DataFrame, quota: int = QUOTA, min_words: int = MIN_WORDS
) -> DataFrame:
    """Saved comments: up to ``quota`` comments of ``min_words`` words per approved video."""
    ids = approved_ids(approved)
    plan = quota_plan(readable_pages(page_summaries(pages, min_words), ids), quota)
    return comments_of(taken_comments(pages, plan, min_words))


def comments_from(summaries: DataFrame, approved: DataFrame) -> DataFrame:
    """:func:`collect_comments` over pages given as their summaries with ``payload``.

    An update has the pages of a few videos: while the chosen ones are few, the pages are not
    shuffled to be picked."""
    plan = cut_lineage(quota_plan(readable_pages(summaries, approved_ids(approved))))
    few = plan.limit(LOOKUP_MAX_ROWS + 1).count() <= LOOKUP_MAX_ROWS
    return comments_of(taken_comments(summaries, plan, join="broadcast" if few else "shuffle_hash"))


def video_comments(spark: SparkSession, root: str) -> DataFrame:
    """Up to 200 comments of at least five words per approved video, in page order."""
    tune(spark)
    return collect_comments(
        read_table(spark, root, "video_comment_pages"), read_table(spark, root, "approved_videos")
    )


def funnel_of(
    pages: DataFrame, approved: DataFrame, quota: int = QUOTA, min_words: int = MIN_WORDS
) -> DataFrame:
    ids = approved_ids(approved)
    readable = readable_pages(page_summaries(pages, min_words), ids)
    plan = quota_plan(readable, quota)
    stop = (
        taken_comments(pages, plan.where("is_stop"), min_words)
        .select("video_id", F.col("page_no").alias("stop_page"), F.col("examined").alias("on_stop"))
    )
    per_video = (
        readable.join(stop, "video_id", "left")
        .groupBy("video_id")
        .agg(
            F.sum(
                F.when(
                    F.col("stop_page").isNull() | (F.col("page_no") < F.col("stop_page")),
                    F.col("n_items"),
                ).otherwise(F.lit(0))
            ).alias("before_stop"),
            F.max("on_stop").alias("on_stop"),
            F.sum("n_valid").alias("valid"),
        )
    )
    return ids.join(per_video, "video_id", "left").select(
        "video_id",
        (F.coalesce("before_stop", F.lit(0)) + F.coalesce("on_stop", F.lit(0)))
        .cast("bigint")
        .alias("scraped"),
        F.least(F.coalesce("valid", F.lit(0)), F.lit(quota)).cast("bigint").alias("saved"),
    ).select(
        "video_id",
        "scraped",
        (F.col("scraped") - F.col("saved")).alias("junk_removed"),
        "saved",
    )


def video_comment_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per approved video: comments examined, rejected as junk and saved."""
    tune(spark)
    return funnel_of(
        read_table(spark, root, "video_comment_pages"), read_table(spark, root, "approved_videos")
    )


def curation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Listed videos never captured and captured videos never listed."""
    tune(spark)
    approved = read_table(spark, root, "approved_videos")
    pages = read_table(spark, root, "video_comment_pages")
    listed = approved.groupBy("video_id").agg(F.count(F.lit(1)).alias("list_lines"))
    ok = (F.col("status") == 200) & pl.parses(F.col("payload"))
    captured = pages.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(ok).alias("ok_captures"),
        F.count_distinct("page_no").alias("pages"),
    )
    return listed.join(captured, "video_id", "full").select(
        "video_id",
        F.col("list_lines").isNotNull().alias("listed"),
        F.coalesce("list_lines", F.lit(0)).cast("bigint").alias("list_lines"),
        F.coalesce("captures", F.lit(0)).cast("bigint").alias("captures"),
        F.coalesce("ok_captures", F.lit(0)).cast("bigint").alias("ok_captures"),
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
    )


def search_hits(searches: DataFrame) -> DataFrame:
    """One row per hit of a usable search response, rank from 1 in payload order."""
    parsed = pl.parse(F.col("payload"), pl.SEARCH_PAGE)
    usable = searches.select("capture_seq", "query", "status", "payload", parsed.alias("j")).where(
        (F.col("status") == 200) & pl.parses(F.col("payload"))
    )
    hit = F.posexplode(F.coalesce(F.col("j.items"), F.array()))
    return (
        usable.select("capture_seq", "query", hit.alias("i", "h"))
        .select(
            "capture_seq",
            "query",
            (F.col("i") + 1).cast("int").alias("rank"),
            F.col("h.id.videoId").alias("video_id"),
            F.col("h.snippet.title").alias("title"),
            F.col("h.snippet.channelTitle").alias("channel"),
        )
        .where(F.col("video_id").isNotNull())
    )


def search_hit_stats(spark: SparkSession, root: str) -> DataFrame:
    """How often and how high each video appears across all search responses."""
    tune(spark)
    hits = search_hits(read_table(spark, root, "video_search_captures"))
    return hits.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("query").alias("queries"),
        F.min("rank").alias("best_rank"),
        F.min_by("query", F.struct("capture_seq", "rank")).alias("first_query"),
    )


def video_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The candidate list handed to curators: the first ten hits of each search
    response, each video once, with the query that found it first as category."""
    tune(spark)
    hits = search_hits(read_table(spark, root, "video_search_captures")).where(
        F.col("rank") <= SEARCH_HITS_PER_QUERY
    )
    first = first_per_key(hits, ["video_id"], ["capture_seq", "rank"])
    return first.select(
        F.lit("YES").alias("Keep?"),
        F.col("query").alias("Category"),
        F.col("video_id").alias("Video_ID"),
        F.col("title").alias("Title"),
        F.col("channel").alias("Channel"),
        tx.absolute_url(WATCH_URL_PREFIX, F.col("video_id")).alias("URL"),
    )


def updated_list(listed: DataFrame, searches: DataFrame, after_seq: int | None = None) -> DataFrame:
    """The hand-edited video list with a line for each video that a search found and it lacks.

    Lines on the list stay as they are, apart from exact repeats.  New lines take their category,
    title and channel from the video's first hit.  With ``after_seq``, only later captures add lines,
    so that lines deleted by hand don't come back.
    """
    if after_seq is not None:
        searches = searches.where(F.col("capture_seq") > after_seq)
    first = first_per_key(search_hits(searches), ["video_id"], ["capture_seq", "rank"])
    new = first.join(listed.select("video_id"), "video_id", "left_anti").select(
        F.lit("YES").alias("keep"), F.col("query").alias("category"), "video_id", "title", "channel", tx.absolute_url(WATCH_URL_PREFIX, "video_id").alias("url")
    )
    return listed.select(*LIST_HEADERS).distinct().unionByName(new)


def curated_list_update(spark: SparkSession, root: str) -> DataFrame:
    """The video list with the videos that searches found since."""
    tune(spark)
    return updated_list(read_table(spark, root, "approved_videos"), read_table(spark, root, "video_search_captures"))


def write_list(listed: DataFrame, path: str) -> None:
    """Export the list as a headed CSV to be edited by hand."""
    csv_io.write_csv(listed.select(*(F.col(c).alias(h) for c, h in LIST_HEADERS.items())), path, skip_empty=False)


def read_list(spark: SparkSession, path: str) -> DataFrame:
    """An edited export, with the columns of the table ``approved_videos``."""
    schema = T.StructType([T.StructField(h, T.StringType()) for h in LIST_HEADERS.values()])
    return csv_io.read_csv(spark, path, schema).toDF(*LIST_HEADERS)


def video_engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per video with saved comments: count, likes and publication time range."""
    c = video_comments(spark, root).withColumn("at", tx.iso_instant(F.col("date")))
    return c.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.sum("likes").alias("total_likes"),
        F.max("likes").alias("max_likes"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    )


def daily_comment_volume(spark: SparkSession, root: str) -> DataFrame:
    """Saved comments and likes per video and UTC publication day."""
    c = video_comments(spark, root).withColumn("day", F.to_date(tx.iso_instant(F.col("date"))))
    return (
        c.where(F.col("day").isNotNull())
        .groupBy("video_id", "day")
        .agg(F.count(F.lit(1)).alias("comments"), F.sum("likes").alias("likes"))
    )


def top_liked_comments(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten most-liked saved comments of each video."""
    c = video_comments(spark, root)
    ranked = top_n_per_group(
        c, ["video_id"], [F.desc_nulls_last("likes"), "page_no", "pos"], k, rank_col="rank"
    )
    return ranked.select(
        "video_id", F.col("rank").cast("int"), "page_no", "pos", "likes", "author", "full_text"
    )


# Reference SQL (DuckDB dialect) over the raw tables, for tests.
CURATION_COVERAGE_SQL = """
WITH l AS (SELECT video_id, count(*) AS list_lines FROM approved_videos GROUP BY video_id),
c AS (
  SELECT video_id, count(*) AS captures,
         count(*) FILTER (WHERE status = 200 AND payload IS NOT NULL AND json_valid(payload)) AS ok_captures,
         count(DISTINCT page_no) AS pages
  FROM video_comment_pages GROUP BY video_id
)
SELECT coalesce(l.video_id, c.video_id) AS video_id,
       l.video_id IS NOT NULL AS listed,
       CAST(coalesce(list_lines, 0) AS BIGINT) AS list_lines,
       CAST(coalesce(captures, 0) AS BIGINT) AS captures,
       CAST(coalesce(ok_captures, 0) AS BIGINT) AS ok_captures,
       CAST(coalesce(pages, 0) AS BIGINT) AS pages
FROM l FULL OUTER JOIN c ON l.video_id = c.video_id
"""
