"""Question-and-answer pages: answers with their nearest header, ad and bot filters,
dedup by text, and the per-company filter funnel.

Each answer takes the nearest header that precedes it in the document (possibly
another answer's) as one unit, so a header without a name never mixes fields of
two headers.  Answers whose third ancestor's text carries an ad marker, or whose
nearest preceding image with an ``alt`` names an assistant, are dropped; then
the first answer per (company, exact text) by ``(capture_seq, pos)`` is kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import text as tx
from reviewlake.operators.ordering import first_per_key
from reviewlake.session import tune
from reviewlake.sources.pages import answer_nodes
from reviewlake.sources.tables import read_table

# Case-sensitive markers of paid placements in an answer's surroundings.
AD_MARKERS = ("Promoted", "Sponsored")
# Marker in an image's alt text that identifies a bot-written answer.
BOT_MARKER = "Assistant"
MORE_MARKER = "(more)"
# Source label written on every answer row.
SOURCE = "Quora"

COLUMNS = [
    "Source", "Company", "Name", "Position", "Date", "Comment_Text", "Sentiment_Label",
    "raw_date", "capture_seq", "pos",
]


def answers_of(pages: DataFrame, markers=AD_MARKERS, bot_marker: str = BOT_MARKER) -> DataFrame:
    """Every answer of status-200 pages with its filter flags (no rows removed)."""
    nodes = answer_nodes(pages.where(F.col("status") == 200), keep=["company"])
    rows = nodes.where(F.col("pos").isNotNull())
    ctx = F.col("ad_context")
    promoted = ctx.isNull() | reduce(lambda a, b: a | b, [ctx.contains(m) for m in markers])
    bot = F.coalesce(F.col("image_alt").contains(bot_marker), F.lit(False))
    raw_date = F.coalesce("raw_date", F.lit(""))
    return rows.select(
        F.lit(SOURCE).alias("Source"),
        F.col("company").alias("Company"),
        F.coalesce("name", F.lit("Anonymous")).alias("Name"),
        F.coalesce("position", F.lit("Null")).alias("Position"),
        tx.from_first_digit(raw_date).alias("Date"),
        tx.strip_marker(F.col("text"), MORE_MARKER).alias("Comment_Text"),
        F.lit("").alias("Sentiment_Label"),
        raw_date.alias("raw_date"),
        "capture_seq",
        "pos",
        promoted.alias("_promoted"),
        (~promoted & bot).alias("_bot"),
    )


def rows_of(answers: DataFrame) -> DataFrame:
    kept = answers.where(~F.col("_promoted") & ~F.col("_bot")).select(*COLUMNS)
    return first_per_key(kept, ["Company", "Comment_Text"], ["capture_seq", "pos"]).select(*COLUMNS)


def extract_answers(pages: DataFrame, markers=AD_MARKERS) -> DataFrame:
    return rows_of(answers_of(pages, markers))


def answer_rows(spark: SparkSession, root: str) -> DataFrame:
    """Answers without ads or bot answers, with header fields, one per exact text."""
    tune(spark)
    return extract_answers(read_table(spark, root, "answer_pages"))


def answer_filter_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per company: answers found, dropped as promoted or bot, duplicates, saved."""
    tune(spark)
    pages = read_table(spark, root, "answer_pages")
    a = answers_of(pages)
    companies = pages.where(F.col("status") == 200).select(F.col("company").alias("Company")).distinct()
    # Counted by text first, so that one pass also tells how many different texts stay.
    texts = a.groupBy("Company", "Comment_Text").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("_promoted").alias("promoted"),
        F.count_if("_bot").alias("bot"),
    )
    counts = texts.groupBy("Company").agg(
        F.sum("n").alias("answers"),
        F.sum("promoted").alias("promoted"),
        F.sum("bot").alias("bot"),
        F.count_if(F.col("n") > F.col("promoted") + F.col("bot")).alias("saved"),
    )
    return (
        companies.join(counts, "Company", "left")
        .select(
            F.col("Company").alias("company"),
            _count("answers").alias("answers"),
            _count("promoted").alias("promoted"),
            _count("bot").alias("bot"),
            (_count("answers") - _count("promoted") - _count("bot") - _count("saved")).alias("duplicates"),
            _count("saved").alias("saved"),
        )
    )


def _count(c: str):
    """A count column from an outer join, 0 where the join found nothing."""
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")
