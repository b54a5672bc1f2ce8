"""Pros-and-cons review pages: cards, resume, per-page progress and capture health.

A page ``(company, page_no)`` is read from its earliest capture that has status
200, is not a challenge page and has cards; its cards all come from the first
card wrapper form that matches anything on the page.  Cards with fewer than
``min_words`` words of pros and cons together are dropped.  There is no
deduplication for this source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reviewlake.functions import text as tx
from reviewlake.operators.ordering import running_total, top_n_per_group
from reviewlake.session import cut_lineage, tune
from reviewlake.sources.pages import pros_cons_cards
from reviewlake.sources.tables import read_table

# Lower-case phrases that mark a bot-challenge page instead of reviews.
BLOCK_PHRASES = ("help us protect glassdoor", "verify you are human")
MIN_WORDS = 15
# Resume point of the stopped collection run, as it was configured there.
RESUME_START_PAGE = 1504
RESUME_ALREADY = 4004
TARGET = 5000

REVIEW_COLUMNS = [
    "company", "page_no", "pos", "capture_seq", "date", "job_title", "rating", "headline",
    "pros", "cons", "full_text",
]


def is_blocked(html, phrases=BLOCK_PHRASES):
    low = F.lower(html)
    return F.coalesce(reduce(lambda a, b: a | b, [low.contains(p) for p in phrases]), F.lit(False))


def page_cards(pages: DataFrame, phrases=BLOCK_PHRASES) -> DataFrame:
    """Card rows of every status-200, non-challenge capture (``pos`` NULL for a
    page without cards), with ``company``, ``page_no`` and ``captured_at``."""
    ok = pages.where(F.col("status") == 200).where(~is_blocked(F.col("html"), phrases))
    return pros_cons_cards(ok, keep=["company", "page_no"])


def used_cards(cards: DataFrame) -> DataFrame:
    """Cards of the earliest capture with cards of each (company, page_no)."""
    with_cards = cards.where(F.col("n_cards") > 0)
    first = F.min("capture_seq").over(W.partitionBy("company", "page_no"))
    return with_cards.withColumn("_first", first).where(F.col("capture_seq") == F.col("_first")).drop("_first")


def reviews_of(cards: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    c = used_cards(cards).select(
        "company",
        "page_no",
        "pos",
        "capture_seq",
        F.coalesce("date", F.lit("N/A")).alias("date"),
        F.coalesce("job_title", F.lit("N/A")).alias("job_title"),
        F.coalesce("rating", F.lit("N/A")).alias("rating"),
        F.coalesce("headline", F.lit("N/A")).alias("headline"),
        F.coalesce("pros", F.lit("")).alias("pros"),
        F.coalesce("cons", F.lit("")).alias("cons"),
    )
    kept = c.where(tx.word_count("pros") + tx.word_count("cons") >= min_words)
    return kept.withColumn("full_text", tx.compose_review("headline", "pros", "cons")).select(
        *REVIEW_COLUMNS
    )


def extract_reviews(
    pages: DataFrame, min_words: int = MIN_WORDS, phrases=BLOCK_PHRASES
) -> DataFrame:
    return reviews_of(page_cards(pages, phrases), min_words)


def pros_cons_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Pros-and-cons reviews with at least fifteen words of pros and cons."""
    tune(spark)
    return extract_reviews(read_table(spark, root, "pros_cons_pages"))


def resume_rows(
    reviews: DataFrame,
    start_page: int = RESUME_START_PAGE,
    already: int = RESUME_ALREADY,
    target: int = TARGET,
) -> DataFrame:
    """From ``start_page`` on, the first ``target - already`` reviews per company."""
    need = max(0, target - already)
    later = reviews.where(F.col("page_no") >= start_page)
    return top_n_per_group(later, ["company"], ["page_no", "pos"], need)


def resume_from_written(reviews: DataFrame, written: DataFrame, target: int = TARGET) -> DataFrame:
    """Rows still to append after an earlier, stopped run wrote ``written``.

    The resume point comes from the output itself: per company, the rows after the
    last written ``(page_no, pos)``, and ``target`` minus the rows already written.
    Companies absent from ``written`` start from their first page.
    """
    done = written.groupBy("company").agg(
        F.max(F.struct("page_no", "pos")).alias("_last"), F.count(F.lit(1)).alias("_already")
    )
    r = reviews.join(done, "company", "left").where(
        F.col("_last").isNull() | (F.struct("page_no", "pos") > F.col("_last"))
    )
    first = top_n_per_group(r, ["company"], ["page_no", "pos"], target, rank_col="_n")
    return first.where(F.col("_n") <= F.lit(target) - F.coalesce("_already", F.lit(0))).drop("_n", "_last", "_already")


def pros_cons_resume(spark: SparkSession, root: str) -> DataFrame:
    """Rows a resumed run takes: from page 1504 on, as many as 5000 - 4004 still need."""
    return resume_rows(pros_cons_reviews(spark, root)).drop("capture_seq")


def page_progress_of(cards: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per page the reviews that its earliest capture with cards adds, and the running total.

    Pages are parsed once: the running total reads the counts, which are fixed before."""
    is_review = tx.word_count("pros") + tx.word_count("cons") >= min_words
    captures = cards.where(F.col("n_cards") > 0).groupBy("company", "page_no", "capture_seq").agg(F.count_if(is_review).alias("added"))
    per_page = cut_lineage(captures.groupBy("company", "page_no").agg(F.min_by("added", "capture_seq").alias("added")))
    return running_total(per_page, ["company"], "page_no", "added", "running_total").select(
        "company", "page_no", "added", F.col("running_total").cast("bigint")
    )


def page_progress(spark: SparkSession, root: str) -> DataFrame:
    """Reviews added per used page and the running total per company."""
    tune(spark)
    return page_progress_of(page_cards(read_table(spark, root, "pros_cons_pages")))


def capture_outcomes(pages: DataFrame, phrases=BLOCK_PHRASES) -> DataFrame:
    """Per capture: ``failed``, ``blocked``, ``empty`` or ``with_cards``."""
    flagged = pages.select(
        "capture_seq", "company", "page_no", "url", "status", "captured_at",
        is_blocked(F.col("html"), phrases).alias("blocked"), "html",
    )
    ok = flagged.where((F.col("status") == 200) & ~F.col("blocked"))
    counts = pros_cons_cards(ok).where(F.col("pos").isNull() | (F.col("pos") == 0)).select(
        "capture_seq", "n_cards"
    )
    return flagged.drop("html").join(counts, "capture_seq", "left").select(
        "capture_seq", "company", "page_no", "url", "status", "captured_at",
        F.when(F.col("status").isNull() | (F.col("status") != 200), "failed")
        .when(F.col("blocked"), "blocked")
        .when(F.col("n_cards") == 0, "empty")
        .otherwise("with_cards")
        .alias("outcome"),
    )


def blocked_page_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily capture health per company: failures, challenges, empty pages."""
    tune(spark)
    o = capture_outcomes(read_table(spark, root, "pros_cons_pages"))
    return o.groupBy("company", F.to_date("captured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("captures"),
        *[F.count_if(F.col("outcome") == k).alias(k) for k in ("failed", "blocked", "empty", "with_cards")],
    )
