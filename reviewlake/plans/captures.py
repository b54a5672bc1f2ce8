"""Collection health across all capture tables.

``capture_status`` gives every capture of every source one row with the reason
it yielded nothing usable (NULL when usable).  Reasons, first match wins:
``network`` (no status), ``http`` (status other than 200), ``parse`` (JSON
source, invalid JSON), ``bad_node`` (threads: a comment without kind, a null
comment time or a null post title), ``blocked`` (pros-and-cons challenge page)
and ``empty`` (HTML source without card or answer elements; JSON source
without items).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reviewlake.functions import text as tx
from reviewlake.operators.ordering import running_max_before
from reviewlake.plans import pros_cons
from reviewlake.session import tune
from reviewlake.sources import payloads as pl
from reviewlake.sources import threads as th
from reviewlake.sources.pages import answer_nodes, star_cards
from reviewlake.sources.tables import CAPTURE_TABLES, read_table

PAGED_TABLES = {
    "video_comment_pages": "video_id",
    "pros_cons_pages": "company",
    "star_review_pages": "company",
}
LATE_AFTER_SECONDS = 3600


def _failed(status):
    return F.when(status.isNull(), "network").when(status != 200, "http")


def _base(df: DataFrame, source: str) -> DataFrame:
    key = CAPTURE_TABLES[source]
    page = F.col("page_no") if "page_no" in df.columns else F.lit(None).cast("int")
    return df.select(
        F.lit(source).alias("source"),
        "capture_seq",
        "captured_at",
        "status",
        F.col(key).alias("key_value"),
        page.alias("page_no"),
        *[c for c in ("url", "reason") if c in df.columns],
    )


def _with_reason(df: DataFrame, source: str, reason) -> DataFrame:
    return _base(df.withColumn("reason", reason), source)


def capture_status(spark: SparkSession, root: str, sources=tuple(CAPTURE_TABLES)) -> DataFrame:
    """One row per capture of every source: ``source, capture_seq, captured_at,
    status, key_value, page_no, url, reason``."""
    tune(spark)
    parts = []
    for source in sources:
        df = read_table(spark, root, source)
        if "url" not in df.columns:
            df = df.withColumn("url", F.lit(None).cast("string"))
        if source in ("video_search_captures", "video_comment_pages"):
            schema = pl.SEARCH_PAGE if source == "video_search_captures" else pl.COMMENT_PAGE
            parsed = pl.parse(F.col("payload"), schema)
            reason = F.coalesce(
                _failed(F.col("status")),
                F.when(~pl.parses(F.col("payload")), "parse"),
                F.when(F.coalesce(F.size(parsed["items"]), F.lit(0)) <= 0, "empty"),
            )
            parts.append(_with_reason(df, source, reason))
        elif source == "thread_captures":
            walked = th.walk_captures(df).where(F.col("pos").isNull() | (F.col("pos") == 0))
            reasons = walked.select("capture_seq", "reason")
            parts.append(_base(df, source).join(reasons, "capture_seq", "left"))
        elif source == "pros_cons_pages":
            outcome = pros_cons.capture_outcomes(df).select("capture_seq", "outcome")
            reason = (
                F.when(F.col("outcome") == "failed", _failed(F.col("status")))
                .when(F.col("outcome") == "blocked", "blocked")
                .when(F.col("outcome") == "empty", "empty")
            )
            parts.append(_base(df, source).join(outcome, "capture_seq").withColumn("reason", reason).drop("outcome"))
        else:
            extract = star_cards if source == "star_review_pages" else answer_nodes
            count_col = "n_cards" if source == "star_review_pages" else "n_answers"
            ok = df.where(F.col("status") == 200)
            counts = extract(ok).where(F.col("pos").isNull() | (F.col("pos") == 0)).select(
                "capture_seq", F.col(count_col).alias("_n")
            )
            reason = F.coalesce(_failed(F.col("status")), F.when(F.col("_n") == 0, "empty"))
            parts.append(
                _base(df, source).join(counts, "capture_seq", "left").withColumn("reason", reason).drop("_n")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def capture_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every capture that yielded no usable content, with the reason."""
    s = capture_status(spark, root)
    return s.where(F.col("reason").isNotNull()).select("source", "capture_seq", "reason", "captured_at")


def write_quarantine(quarantine: DataFrame, path: str) -> None:
    """Write the quarantine as a Parquet table partitioned by source."""
    quarantine.write.mode("overwrite").partitionBy("source").parquet(path)


def capture_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily capture counts per source by outcome."""
    s = capture_status(spark, root)
    return s.groupBy("source", F.to_date("captured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(F.col("status") == 200).alias("ok"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 200)).alias("http_error"),
        F.count_if(F.col("status").isNull()).alias("network"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
    )


def retry_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Per paged source: pages, retried pages, pages recovered by a retry, lost pages."""
    s = capture_status(spark, root, sources=tuple(PAGED_TABLES))
    usable = F.col("reason").isNull()
    pages = s.groupBy("source", "key_value", "page_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(usable, F.col("capture_seq")).alias("first_ok"),
        F.max(usable).alias("any_ok"),
    )
    return pages.groupBy("source").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("n") > 1).alias("retried"),
        F.count_if(~F.col("first_ok") & F.col("any_ok")).alias("recovered"),
        F.count_if(~F.col("any_ok")).alias("lost"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("extra_captures"),
    )


def gaps_of(pages: DataFrame) -> DataFrame:
    """Maximal runs of uncaptured page numbers below each key's largest page.

    ``pages`` has ``source, key_value, page_no`` (any duplicates).  Run starts
    and ends are found with anti joins on ``(key, page)``, then paired in page
    order; only run boundaries are ranked, never a key's full page list.
    """
    keys = ["source", "key_value"]
    p = pages.where(F.col("page_no") >= 1).select(*keys, "page_no").distinct()
    top = p.groupBy(*keys).agg(F.max("page_no").alias("top"))
    after = p.select(*keys, (F.col("page_no") + 1).alias("page_no"))
    starts = after.join(p, [*keys, "page_no"], "left_anti").join(top, keys).where(
        F.col("page_no") < F.col("top")
    ).select(*keys, F.col("page_no").alias("gap_start"))
    first_missing = top.join(p.where(F.col("page_no") == 1), keys, "left_anti").where(
        F.col("top") > 1
    ).select(*keys, F.lit(1).alias("gap_start"))
    starts = starts.unionByName(first_missing)
    before = p.where(F.col("page_no") > 1).select(*keys, (F.col("page_no") - 1).alias("page_no"))
    ends = before.join(p, [*keys, "page_no"], "left_anti").select(*keys, F.col("page_no").alias("gap_end"))
    w_s = W.partitionBy(*keys).orderBy("gap_start")
    w_e = W.partitionBy(*keys).orderBy("gap_end")
    s = starts.withColumn("k", F.row_number().over(w_s))
    e = ends.withColumn("k", F.row_number().over(w_e))
    return s.join(e, [*keys, "k"]).select(
        *keys,
        F.col("gap_start").cast("int"),
        F.col("gap_end").cast("int"),
        (F.col("gap_end") - F.col("gap_start") + 1).cast("int").alias("pages"),
    )


def crawl_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of never-captured pages below each key's furthest captured page."""
    tune(spark)
    parts = [
        read_table(spark, root, t).select(F.lit(t).alias("source"), F.col(k).alias("key_value"), "page_no")
        for t, k in PAGED_TABLES.items()
    ]
    pages = parts[0]
    for p in parts[1:]:
        pages = pages.unionByName(p)
    return gaps_of(pages)


def late_captures(spark: SparkSession, root: str, tolerance_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Captures fetched more than an hour before a capture that arrived earlier."""
    tune(spark)
    parts = [
        read_table(spark, root, t).select(F.lit(t).alias("source"), "capture_seq", "captured_at")
        for t in CAPTURE_TABLES
    ]
    caps = parts[0]
    for p in parts[1:]:
        caps = caps.unionByName(p)
    # Fixed-width blocks of capture_seq per source, about 4096 captures each.
    bounds = caps.groupBy("source").agg(
        F.min("capture_seq").alias("lo"),
        F.greatest(
            F.lit(1).cast("bigint"),
            ((F.max("capture_seq") - F.min("capture_seq")) / F.greatest(F.count(F.lit(1)) / 4096, F.lit(1.0))).cast("bigint"),
        ).alias("width"),
    )
    caps = caps.join(F.broadcast(bounds), "source")
    block = F.floor((F.col("capture_seq") - F.col("lo")) / F.col("width"))
    marked = running_max_before(
        caps.withColumn("_ts", F.unix_micros("captured_at")),
        ["source"], "capture_seq", "_ts", "_high", block,
    )
    late = marked.where(F.col("_high") - F.col("_ts") > F.lit(tolerance_seconds * 1_000_000))
    return late.select(
        "source",
        "capture_seq",
        "captured_at",
        F.floor((F.col("_high") - F.col("_ts")) / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"),
    )


def recollect_requests(spark: SparkSession, root: str) -> DataFrame:
    """Page addresses to fetch again: uncaptured or never-usable pages of review companies."""
    sources = ("pros_cons_pages", "star_review_pages")
    s = capture_status(spark, root, sources=sources)
    keys = ["source", "key_value"]
    pages = s.groupBy(*keys, "page_no").agg(F.max(F.col("reason").isNull()).alias("any_ok"))
    unusable = pages.where(~F.col("any_ok")).select(*keys, "page_no")
    gaps = gaps_of(s.select(*keys, "page_no")).select(
        *keys, F.explode(F.sequence("gap_start", "gap_end")).alias("page_no")
    )
    listed = unusable.unionByName(gaps)
    template = s.groupBy(*keys).agg(F.max_by("url", "capture_seq").alias("template"))
    url = F.when(
        F.col("source") == "pros_cons_pages", tx.page_url(F.col("template"), F.col("page_no"))
    ).otherwise(tx.offset_url(F.col("template"), (F.col("page_no") - 1) * 20))
    return listed.join(template, keys).select(
        "source", F.col("key_value").alias("company"), F.col("page_no").cast("int"), url.alias("url")
    )


def write_requests(requests: DataFrame, path: str) -> None:
    """Write the request list where the collectors pick it up (Parquet, by source)."""
    requests.write.mode("overwrite").partitionBy("source").parquet(path)


# Reference SQL (DuckDB dialect) over the raw capture tables, for tests.
CRAWL_GAPS_SQL = """
WITH pages AS (
  SELECT DISTINCT source, key_value, page_no FROM (
    SELECT 'video_comment_pages' AS source, video_id AS key_value, page_no FROM video_comment_pages
    UNION ALL SELECT 'pros_cons_pages', company, page_no FROM pros_cons_pages
    UNION ALL SELECT 'star_review_pages', company, page_no FROM star_review_pages
  ) WHERE page_no >= 1
),
n AS (
  SELECT *, lead(page_no) OVER (PARTITION BY source, key_value ORDER BY page_no) AS nxt,
         min(page_no) OVER (PARTITION BY source, key_value) AS lo
  FROM pages
)
SELECT source, key_value, CAST(page_no + 1 AS INTEGER) AS gap_start, CAST(nxt - 1 AS INTEGER) AS gap_end,
       CAST(nxt - page_no - 1 AS INTEGER) AS pages
FROM n WHERE nxt > page_no + 1
UNION ALL
SELECT DISTINCT source, key_value, 1, CAST(lo - 1 AS INTEGER), CAST(lo - 1 AS INTEGER) FROM n WHERE lo > 1
"""

LATE_CAPTURES_SQL = """
WITH caps AS (
  SELECT 'thread_captures' AS source, capture_seq, captured_at FROM thread_captures
  UNION ALL SELECT 'video_search_captures', capture_seq, captured_at FROM video_search_captures
  UNION ALL SELECT 'video_comment_pages', capture_seq, captured_at FROM video_comment_pages
  UNION ALL SELECT 'pros_cons_pages', capture_seq, captured_at FROM pros_cons_pages
  UNION ALL SELECT 'star_review_pages', capture_seq, captured_at FROM star_review_pages
  UNION ALL SELECT 'answer_pages', capture_seq, captured_at FROM answer_pages
),
m AS (
  SELECT *, max(captured_at) OVER (PARTITION BY source ORDER BY capture_seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM caps
)
SELECT source, capture_seq, captured_at,
       CAST(floor((epoch_us(high) - epoch_us(captured_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM m WHERE epoch_us(high) - epoch_us(captured_at) > 3600000000
"""
