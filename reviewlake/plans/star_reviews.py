"""Star-rated review pages: cards, dedup by exact text, per-company cap, reports.

All status-200 captures are read (a page fetched twice gives its cards twice);
cards without a review body are dropped, bodies under ``min_chars`` code points
are dropped, then per company the first row of each exact body text by
``(capture_seq, pos)`` is kept, and of those the first ``cap``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reviewlake.functions import text as tx
from reviewlake.operators.ordering import first_per_key, top_n_per_group
from reviewlake.session import tune
from reviewlake.sources.pages import star_cards
from reviewlake.sources.tables import read_table

MIN_CHARS = 100
CAP = 5000
OFFSET_STEP = 20

COLUMNS = [
    "company", "capture_seq", "pos", "title", "comment", "star_rating", "job_position",
    "date", "location",
]


def cards_of(pages: DataFrame) -> DataFrame:
    """Card rows (``pos`` NULL for a page without cards) of status-200 captures."""
    return star_cards(pages.where(F.col("status") == 200), keep=["company", "page_no"])


def typed_cards(cards: DataFrame) -> DataFrame:
    return cards.where(F.col("pos").isNotNull()).select(
        "company",
        "capture_seq",
        "pos",
        F.coalesce("title", F.lit("N/A")).alias("title"),
        "comment",
        tx.first_number("rating_label").alias("star_rating"),
        F.coalesce("job_position", F.lit("N/A")).alias("job_position"),
        F.coalesce("date", F.lit("N/A")).alias("date"),
        F.coalesce("location_primary", "location_fallback", F.lit("N/A")).alias("location"),
    )


def long_bodies(cards: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    return typed_cards(cards).where(
        F.col("comment").isNotNull() & (F.length("comment") >= min_chars)
    )


def first_texts(rows: DataFrame) -> DataFrame:
    """First row per (company, exact comment) by (capture_seq, pos)."""
    return first_per_key(rows, ["company", "comment"], ["capture_seq", "pos"]).select(*COLUMNS)


def reviews_of(cards: DataFrame, min_chars: int = MIN_CHARS, cap: int = CAP) -> DataFrame:
    distinct = first_texts(long_bodies(cards, min_chars))
    return top_n_per_group(distinct, ["company"], ["capture_seq", "pos"], cap)


def extract_reviews(pages: DataFrame, min_chars: int = MIN_CHARS, cap: int = CAP) -> DataFrame:
    return reviews_of(cards_of(pages), min_chars, cap)


def star_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Star reviews with bodies of at least 100 characters, deduplicated and capped."""
    tune(spark)
    return extract_reviews(read_table(spark, root, "star_review_pages"))


def star_review_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per company: cards lost to no body, short body, duplicate text, the cap; saved."""
    tune(spark)
    return funnel_of(cards_of(read_table(spark, root, "star_review_pages")))


def funnel_of(cards: DataFrame, min_chars: int = MIN_CHARS, cap: int = CAP) -> DataFrame:
    """The funnel in one pass over the cards, which are counted by text first.  A page without
    cards has a row without ``pos``: it counts as no card but keeps its company listed."""
    texts = cards.groupBy("company", "comment").agg(F.count("pos").alias("n"))
    is_long = F.length("comment") >= min_chars
    of = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    counts = texts.groupBy("company").agg(
        F.sum("n").alias("cards"),
        of(F.col("comment").isNull()).alias("no_body"),
        of(~is_long).alias("too_short"),
        of(is_long).alias("long"),
        F.count_if(is_long).alias("distinct_bodies"),
    )
    saved = F.least("distinct_bodies", F.lit(cap).cast("bigint"))
    return counts.select(
        "company",
        "cards",
        "no_body",
        "too_short",
        (F.col("long") - F.col("distinct_bodies")).alias("duplicates"),
        (F.col("distinct_bodies") - saved).alias("over_cap"),
        saved.alias("saved"),
    )


def next_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Next offset address after each company's furthest status-200 page."""
    tune(spark)
    pages = read_table(spark, root, "star_review_pages").where(F.col("status") == 200)
    last = pages.groupBy("company").agg(
        F.max_by(F.struct("page_no", "url"), F.struct("page_no", "capture_seq")).alias("l")
    )
    return last.select(
        "company",
        F.col("l.page_no").alias("last_page_no"),
        F.col("l.url").alias("last_url"),
        tx.next_offset_url(F.col("l.url"), OFFSET_STEP).alias("next_url"),
    )


def location_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Star review counts and mean rating per company and reviewer location."""
    r = star_reviews(spark, root).where(F.col("location") != "N/A")
    return r.groupBy("company", "location").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("star_rating").alias("rated"),
        F.avg("star_rating").alias("mean_rating"),
    )


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Star histogram per company and source for both rated review sources."""
    from reviewlake.plans import pros_cons

    pc = pros_cons.pros_cons_reviews(spark, root).select(
        "company", F.lit("pros_cons").alias("source"), tx.first_number("rating").alias("r")
    )
    st = star_reviews(spark, root).select(
        "company", F.lit("star").alias("source"), F.col("star_rating").alias("r")
    )
    rated = pc.unionByName(st).where(F.col("r").between(1, 5))
    hist = rated.groupBy("company", "source", F.floor("r").cast("int").alias("stars")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    total = F.sum("reviews").over(W.partitionBy("company", "source"))
    return hist.withColumn("share", F.col("reviews") / total)


# Reference SQL (DuckDB dialect) over the raw capture table, for tests.
NEXT_PAGE_URLS_SQL = r"""
WITH last AS (
  SELECT company, page_no AS last_page_no, url AS last_url,
         row_number() OVER (PARTITION BY company ORDER BY page_no DESC, capture_seq DESC) AS rn
  FROM star_review_pages WHERE status = 200
)
SELECT company, last_page_no, last_url,
  CASE WHEN regexp_matches(last_url, 'start=[0-9]') THEN
         regexp_extract(last_url, '^(.*?start=)([0-9]+)(.*)$', 1)
         || CAST(CAST(regexp_extract(last_url, '^(.*?start=)([0-9]+)(.*)$', 2) AS HUGEINT) + 20 AS VARCHAR)
         || regexp_extract(last_url, '^(.*?start=)([0-9]+)(.*)$', 3)
       WHEN contains(last_url, 'start=') THEN NULL
       WHEN contains(last_url, '?') THEN last_url || '&start=20'
       ELSE last_url || '?start=20' END AS next_url
FROM last WHERE rn = 1
"""
