"""Discussion threads: flat post/comment table, capture outcomes and reports.

Every job takes ``(spark, root)``; ``root`` holds ``thread_captures.parquet``.
The ``*_of`` functions hold the logic over DataFrames so that the streaming and
merge jobs can reuse them on increments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reviewlake.functions import text as tx
from reviewlake.session import cut_lineage, tune
from reviewlake.sources import grouped
from reviewlake.sources import threads as th
from reviewlake.sources.tables import SCHEMAS, read_table


def walked(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    return th.walk_captures(read_table(spark, root, "thread_captures"))


def thread_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every captured thread flattened to a post row and its comments in pre-order."""
    return th.thread_rows_from(walked(spark, root))


def outcomes_of(captures: DataFrame, walk: DataFrame) -> DataFrame:
    per_capture = walk.groupBy("capture_seq").agg(
        F.count("pos").alias("rows"), F.max("reason").alias("reason")
    )
    return (
        captures.select("capture_seq", "thread_url")
        .join(per_capture, "capture_seq", "left")
        .select(
            "capture_seq",
            "thread_url",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            (F.coalesce("rows", F.lit(0)) > 0).alias("succeeded"),
            F.when(F.coalesce("rows", F.lit(0)) == 0, F.col("reason")).alias("reason"),
        )
    )


def thread_capture_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per capture: rows produced, success, and why it failed."""
    tune(spark)
    caps = read_table(spark, root, "thread_captures")
    return outcomes_of(caps, th.walk_captures(caps))


def type_counts_of(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("type") == "post").alias("post_rows"),
        F.count_if(F.col("type") == "comment").alias("comment_rows"),
    )


def thread_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total, post and comment row counts of the flattened table."""
    return type_counts_of(thread_rows(spark, root))


def posts_per_subreddit_of(rows: DataFrame) -> DataFrame:
    return (
        rows.where((F.col("type") == "post") & F.col("subreddit").isNotNull())
        .groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("posts"))
        .orderBy(F.desc("posts"), "subreddit")
    )


def posts_per_subreddit(spark: SparkSession, root: str) -> DataFrame:
    """Post rows per subreddit, largest first."""
    return posts_per_subreddit_of(thread_rows(spark, root))


def top_posts_of(rows: DataFrame, k: int = 3) -> DataFrame:
    order = [F.desc_nulls_last("score"), F.asc("capture_seq"), F.asc("pos")]
    top = rows.where(F.col("type") == "post").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(W.orderBy(*order)).alias("rank"),
        "capture_seq",
        "post_id",
        "title",
        "score",
        "num_comments",
        tx.summary_line("score", "num_comments", "title").alias("summary_line"),
    )


def top_posts_summary(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-scoring posts with a one-line summary each."""
    return top_posts_of(thread_rows(spark, root))


def comments_per_thread(spark: SparkSession, root: str) -> DataFrame:
    """Comments extracted per flattened capture beside the count the post reports."""
    rows = thread_rows(spark, root)
    per = rows.groupBy("capture_seq").agg(
        F.max(F.when(F.col("type") == "post", F.col("post_id"))).alias("post_id"),
        F.count_if(F.col("type") == "comment").alias("comments"),
        F.max(F.when(F.col("type") == "post", F.col("num_comments"))).alias("num_comments"),
        F.count_if(F.col("type") == "post").alias("_posts"),
    )
    return per.where(F.col("_posts") > 0).select(
        "capture_seq",
        "post_id",
        F.col("comments").cast("bigint").alias("comments"),
        "num_comments",
        (F.col("num_comments") - F.col("comments")).alias("missing"),
    )


def thread_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Canonical JSON endpoint per distinct thread address, with capture counts."""
    tune(spark)
    caps = read_table(spark, root, "thread_captures")
    return caps.groupBy("thread_url").agg(
        tx.json_endpoint(F.col("thread_url")).alias("endpoint"),
        F.count(F.lit(1)).alias("captures"),
        F.count_if(F.col("status") == 200).alias("ok_captures"),
    )


def thread_depth_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per flattened capture: comment count, top-level count and deepest level."""
    walk = walked(spark, root).where(F.col("reason").isNull())
    per = walk.groupBy("capture_seq").agg(
        F.max(F.when(F.col("type") == "post", F.col("post_id"))).alias("post_id"),
        F.count_if(F.col("type") == "comment").alias("comments"),
        F.count_if(F.col("depth") == 1).alias("top_level"),
        F.max("depth").alias("max_depth"),
        F.count_if(F.col("type") == "post").alias("_posts"),
    )
    return per.where(F.col("_posts") > 0).select(
        "capture_seq",
        "post_id",
        F.col("comments").cast("bigint").alias("comments"),
        F.col("top_level").cast("bigint").alias("top_level"),
        F.col("max_depth").cast("int").alias("max_depth"),
    )


UPSERT_COLUMNS = [
    "type", "item_id", "post_id", "capture_seq", "subreddit", "author", "comment_author",
    "title", "selftext", "comment_body", "score", "comment_score", "created_utc",
]


def _items(rows: DataFrame) -> DataFrame:
    item = F.when(F.col("type") == "post", F.col("post_id")).otherwise(F.col("comment_id"))
    return rows.withColumn("item_id", item)


def upsert_from_rows(rows: DataFrame) -> DataFrame:
    """Latest row per (type, item_id) over flattened thread rows, in one aggregation."""
    value_cols = [c for c in UPSERT_COLUMNS if c not in ("type", "item_id")]
    latest = _items(rows).groupBy("type", "item_id").agg(
        F.max_by(F.struct(*value_cols), F.struct(F.col("capture_seq"), -F.col("pos"))).alias("_r"),
        F.count_distinct("capture_seq").alias("captures_seen"),
    )
    return latest.select("type", "item_id", *[f"_r.{c}" for c in value_cols], "captures_seen")


def thread_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One current row per post and per comment, from the latest capture holding it."""
    return upsert_from_rows(thread_rows(spark, root))


def merge_thread_items(spark: SparkSession, path: str, captures: DataFrame, buckets: int = grouped.BUCKETS) -> list[int]:
    """Merge new thread captures into the items kept at ``path``, one row per post and per comment.

    Only threads with new captures are worked on; captures merged before change nothing.  Returns
    the buckets written; :func:`thread_items` reads the table.
    """
    tune(spark)
    rows = cut_lineage(th.thread_rows_from(th.walk_captures(captures)))
    groups, history = grouped.add_captures(rows, f"{path}/landed", "post_id", buckets)
    items = upsert_from_rows(history)
    return grouped.replace_groups(items.withColumn("grp", F.col("post_id")), f"{path}/items", groups, buckets)


def thread_items(spark: SparkSession, path: str) -> DataFrame:
    """The items that :func:`merge_thread_items` keeps at ``path``."""
    no_captures = spark.createDataFrame([], SCHEMAS["thread_captures"])
    like = upsert_from_rows(th.thread_rows_from(th.walk_captures(no_captures)))
    return grouped.current(spark, f"{path}/items", like.schema).select(*like.columns)


# Reference SQL (DuckDB dialect) over the raw capture table, for tests.
THREAD_ENDPOINTS_SQL = """
SELECT thread_url,
       CASE WHEN suffix(thread_url, '.json') THEN thread_url
            ELSE regexp_replace(thread_url, '/+$', '') || '.json' END AS endpoint,
       count(*) AS captures,
       count(*) FILTER (WHERE status = 200) AS ok_captures
FROM thread_captures
GROUP BY thread_url
"""
