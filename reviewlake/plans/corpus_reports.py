"""Corpus-wide reports: authors, lengths, frequent terms and duplicate texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import text as tx
from reviewlake.operators.ordering import top_n_per_group
from reviewlake.plans import corpus as cp
from reviewlake.session import cut_lineage, small_side
from reviewlake.sources.tables import read_table

# Groups whose estimated author count is below this are counted exactly.
EXACT_BELOW = 1000
# Terms above this share of all tokens are reported by frequent_terms_approx; it
# sits between the must-report (0.1%) and must-not-report (0.05%) shares.
FREQUENT_SHARE = 0.00075


def author_activity(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The most active named authors per source."""
    rows = cp.review_corpus(spark, root).where(F.col("author").isNotNull())
    per = rows.groupBy("source", "author").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("company").alias("companies")
    )
    ranked = top_n_per_group(per, ["source"], [F.desc("reviews"), "author"], k, rank_col="rank")
    return ranked.select("source", F.col("rank").cast("int"), "author", "reviews", "companies")


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors per source and company (HyperLogLog++, 1% error);
    groups with a small estimate are counted exactly, which costs little."""
    rows = cut_lineage(cp.review_corpus(spark, root).where(F.col("author").isNotNull()))
    est = rows.groupBy("source", "company").agg(
        F.approx_count_distinct("author", 0.01).alias("est"), F.count(F.lit(1)).alias("reviews")
    )
    small = est.where(F.col("est") < EXACT_BELOW).select(
        F.col("source").alias("s"), F.col("company").alias("c")
    )
    small = small_side(small, 100_000)
    in_small = rows.join(
        small, (rows["source"] == small["s"]) & rows["company"].eqNullSafe(small["c"]), "left_semi"
    )
    exact = (
        in_small.select("source", "company", "author")
        .distinct()
        .groupBy("source", "company")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    joined = est.join(
        exact, (est["source"] == exact["source"]) & est["company"].eqNullSafe(exact["company"]), "left"
    )
    return joined.select(
        est["source"],
        est["company"],
        F.coalesce(exact["exact"], est["est"]).cast("bigint").alias("authors"),
        est["reviews"],
    )


def review_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of review length in words."""
    rows = cp.clean_corpus(spark, root).withColumn("n", tx.word_count(F.col("clean_text")))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], 10000)
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("reviews"), q.alias("q"), F.max("n").cast("bigint").alias("max_words")
    ).select(
        "source",
        "reviews",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        "max_words",
    )


def frequent_terms_approx(spark: SparkSession, root: str) -> DataFrame:
    """Terms above 0.075% of all review tokens, with their counts.

    Counts come from a map-side-combined aggregation, so they are exact; only
    the total is brought to the driver to set the threshold.
    """
    toks = cp.tokens_of(cp.clean_corpus(spark, root), read_table(spark, root, "lemmas"))
    counts = cut_lineage(
        toks.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    )
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    return counts.where(F.col("occurrences") > F.lit(FREQUENT_SHARE * total))


def cross_source_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned texts found under two or more (source, company) pairs."""
    return repeated_texts(cp.clean_corpus(spark, root))


def repeated_texts(rows: DataFrame) -> DataFrame:
    """Texts of ``rows`` that more than one (source, company) pair has; no company counts as one.

    The pairs of a text are collected, of which there are no more than companies: counting them as
    distinct values would send each text through the shuffle several times.
    """
    per = rows.groupBy("clean_text").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.collect_set(F.struct("source", "company")).alias("pairs"),
        F.min("review_id").alias("first_review_id"),
    )
    companies = F.array_distinct(F.array_compact("pairs.company"))
    return per.where(F.size("pairs") >= 2).select(
        "clean_text",
        "reviews",
        F.array_sort(F.array_distinct("pairs.source")).alias("sources"),
        F.size(companies).cast("bigint").alias("companies"),
        "first_review_id",
    )


def duplicate_rate_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate rate of cleaned texts within each source."""
    rows = cp.clean_corpus(spark, root)
    per = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("clean_text").alias("distinct_texts")
    )
    return per.withColumn("duplicate_share", 1 - F.col("distinct_texts") / F.col("reviews"))
