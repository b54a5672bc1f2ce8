"""Lexicon sentiment scores, labels, and the reports built on them.

Valence scoring (after Hutto and Gilbert, 2014): each token that is a lexicon
term with a valence scores that valence; an intensifier right before it moves
the score away from zero by the intensifier's weight (a negative weight damps
it); a negator among the three previous tokens multiplies it by the nearest
negator's weight.  ``compound = s / sqrt(s^2 + 15)`` scales the sum ``s`` into
``[-1, 1]``.  Reviews are scored where they lie, with the lexicon and modifier tables
at hand in each task.  Only tables too large for that, or with several rows for a term,
are joined: then tokens are exploded with their three predecessors already attached, so
the look-back needs no window.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reviewlake.functions import text as tx
from reviewlake.operators.ordering import top_n_per_group
from reviewlake.plans import corpus as cp
from reviewlake.session import cut_lineage, lookup, small_side, tune
from reviewlake.sources.tables import LOOKUP_MAX_ROWS, SCHEMAS, read_table

ALPHA = 15.0
POSITIVE_AT = 0.05
NEGATIVE_AT = -0.05
LABELS = ["negative", "neutral", "positive"]


def token_windows(clean: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One row per token with its three predecessors (``p1`` nearest); a review
    without tokens keeps one row with a NULL token.

    The ``keep`` columns are set on the review's first row only and are NULL on
    the others, so a long text is not copied once per token through the joins
    and the shuffle that follow."""
    t = F.col("_t")

    def shifted(k):
        return F.transform(t, lambda x, i: F.when(i >= k, F.element_at(t, i - k + 1)))

    z = F.arrays_zip(t.alias("tok"), shifted(1).alias("p1"), shifted(2).alias("p2"), shifted(3).alias("p3"))
    base = clean.select("review_id", *keep, tx.tokens(F.col("clean_text")).alias("_t"))
    first_row = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    return base.select("review_id", *keep, F.posexplode_outer(z).alias("_pos", "z")).select(
        "review_id", *[F.when(first_row, F.col(k)).alias(k) for k in keep], "z.tok", "z.p1", "z.p2", "z.p3"
    )


def scored_tokens(clean: DataFrame, lexicon: DataFrame, modifiers: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Every token row (see :func:`token_windows`) with its ``score``: NULL unless
    the token is a lexicon term with a valence.  ``keep`` columns are set on each
    review's first row only."""
    lex = small_side(
        lexicon.where(F.col("valence").isNotNull()).select(F.col("term").alias("tok"), "valence"),
        LOOKUP_MAX_ROWS,
    )
    mods = modifiers.select("term", "kind", "weight")
    inten = small_side(
        mods.where(F.col("kind") == "intensifier").select(F.col("term").alias("p1"), F.col("weight").alias("w_int")),
        LOOKUP_MAX_ROWS,
    )
    neg = small_side(mods.where(F.col("kind") == "negator").select("term", "weight"), LOOKUP_MAX_ROWS)
    t = token_windows(clean, keep).join(lex, "tok", "left")
    t = t.join(inten, "p1", "left")
    for k in (1, 2, 3):
        t = t.join(
            neg.select(F.col("term").alias(f"p{k}"), F.col("weight").alias(f"w_neg{k}")), f"p{k}", "left"
        )
    v = F.col("valence")
    boosted = (
        F.when(F.col("w_int").isNull(), v)
        .when(v > 0, v + F.col("w_int"))
        .when(v < 0, v - F.col("w_int"))
        .otherwise(v)
    )
    negator = F.coalesce("w_neg1", "w_neg2", "w_neg3")
    return t.select(
        "review_id", *keep, F.when(negator.isNull(), boosted).otherwise(boosted * negator).alias("score")
    )


def valence_of(clean: DataFrame, lexicon: DataFrame, modifiers: DataFrame, keep: list[str] = ()) -> DataFrame:
    """``review_id, *keep, valence_sum, compound, matched``, one row per review."""
    tables = [lexicon.select("term", "valence")]
    tables += [modifiers.where(F.col("kind") == k).select("term", "weight") for k in ("intensifier", "negator")]
    found = [lookup(t, LOOKUP_MAX_ROWS) for t in tables]
    if None in found:
        per = scored_tokens(clean, lexicon, modifiers, keep).groupBy("review_id").agg(
            *[F.first(k, ignorenulls=True).alias(k) for k in keep],
            F.sum("score").alias("s"),
            F.count("score").alias("m"),
        )
    else:
        per = clean.select("review_id", *keep, _scores(*found)("clean_text").alias("_v")).select("review_id", *keep, "_v.s", "_v.m")
    s = F.coalesce("s", F.lit(0.0))
    return per.select(
        "review_id",
        *keep,
        s.alias("valence_sum"),
        (s / F.sqrt(s * s + F.lit(ALPHA))).alias("compound"),
        F.col("m").cast("bigint").alias("matched"),
    )


def _scores(valence: dict, intensifiers: dict, negators: dict):
    """Column function: sum ``s`` and number ``m`` of the scores of a text's lexicon terms."""

    def score(tokens: list[str], i: int) -> float:
        v = valence[tokens[i]]
        boost = intensifiers.get(tokens[i - 1], 0.0) if i else 0.0
        v += boost if v > 0 else -boost if v < 0 else 0.0
        nearest = (negators[t] for t in reversed(tokens[max(0, i - 3) : i]) if t in negators)
        return v * next(nearest, 1.0)

    @F.arrow_udf("s double, m long")
    def scores(texts: pa.Array) -> pa.Array:
        sums, matched = [], []
        for text in texts.to_pylist():
            tokens = tx.token_list(text or "")
            found = [score(tokens, i) for i, t in enumerate(tokens) if t in valence]
            # Not sum(), which corrects rounding: scores that are joined add up without that.
            sums.append(reduce(add, found, 0.0))
            matched.append(len(found))
        return pa.StructArray.from_arrays([pa.array(sums, pa.float64()), pa.array(matched, pa.int64())], ["s", "m"])

    return scores


def _inputs(spark: SparkSession, root: str):
    tune(spark)
    return (
        read_table(spark, root, "lexicon"),
        read_table(spark, root, "modifiers"),
    )


def valence_scores(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based valence sum, compound score and matched-token count per review."""
    lexicon, modifiers = _inputs(spark, root)
    return valence_of(cp.clean_corpus(spark, root), lexicon, modifiers)


def polarity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean lexicon polarity and subjectivity of matched words per review."""
    lexicon, _ = _inputs(spark, root)
    return polarity_of(cp.clean_corpus(spark, root), lexicon)


def polarity_of(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    lex = small_side(
        lexicon.where(F.col("polarity").isNotNull()).select(
            F.col("term").alias("tok"), "polarity", "subjectivity"
        ),
        LOOKUP_MAX_ROWS,
    )
    toks = clean.select("review_id", F.explode_outer(tx.tokens(F.col("clean_text"))).alias("tok"))
    per = toks.join(lex, "tok", "left").groupBy("review_id").agg(
        F.avg("polarity").alias("polarity"),
        F.avg("subjectivity").alias("subjectivity"),
        F.count("polarity").cast("bigint").alias("matched"),
    )
    return per


def label(score):
    return (
        F.when(score >= POSITIVE_AT, "positive").when(score <= NEGATIVE_AT, "negative").otherwise("neutral")
    )


def rating_label(rating):
    return F.when(rating >= 4, "positive").when(rating <= 2, "negative").when(rating.isNotNull(), "neutral")


def labelled_of(corpus: DataFrame, lexicon: DataFrame, modifiers: DataFrame, more: list[str] = ()) -> DataFrame:
    """Clean corpus rows with their compound score, label and rating label.

    Carries ``job_title``, ``author`` and the columns in ``more`` from the corpus.
    """
    keep = ["source", "company", "created_at", "rating", "engagement", "job_title", "author", "clean_text", *more]
    clean = cp.clean_of(corpus, keep=["job_title", "author", *more])
    v = valence_of(clean, lexicon, modifiers, keep=keep)
    return v.withColumn("label", label(F.col("compound"))).withColumn(
        "rating_label", rating_label(F.col("rating"))
    )


#: Capture tables whose reviews have a star rating, and those that also name company and job title.
RATED = ["pros_cons_pages", "star_review_pages"]
OF_COMPANIES = [*RATED, "answer_pages"]
#: Capture tables whose texts have votes or likes.
WITH_ENGAGEMENT = ["thread_captures", "video_comment_pages"]


def labelled(spark: SparkSession, root: str, sources: list[str] = cp.REVIEW_SOURCES) -> DataFrame:
    lexicon, modifiers = _inputs(spark, root)
    return labelled_of(cp.review_corpus(spark, root, sources), lexicon, modifiers)


def sentiment_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label per cleaned review from its valence score and from its star rating."""
    return labelled(spark, root).select("review_id", "source", "compound", "label", "rating_label")


def _share(name: str, value: str):
    return F.avg(F.when(F.col("label") == value, 1.0).otherwise(0.0)).alias(name)


def company_sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per company and source: volume, mean score, label shares and mean rating."""
    return (
        labelled(spark, root, OF_COMPANIES)
        .where(F.col("company").isNotNull())
        .groupBy("company", "source")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("compound").alias("mean_compound"),
            _share("positive_share", "positive"),
            _share("neutral_share", "neutral"),
            _share("negative_share", "negative"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def monthly_sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly review count, mean score and negative share per source and company."""
    return (
        labelled(spark, root)
        .where(F.col("created_at").isNotNull())
        .groupBy("source", "company", F.trunc(F.to_date("created_at"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("compound").alias("mean_compound"),
            _share("negative_share", "negative"),
        )
    )


def rating_sentiment_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Confusion table of text labels against rating labels, per source."""
    rows = labelled(spark, root, RATED).where(F.col("rating_label").isNotNull())
    cells = rows.groupBy("source", "rating_label", "label").agg(F.count(F.lit(1)).alias("reviews"))
    per_rating = W.partitionBy("source", "rating_label")
    per_source = W.partitionBy("source")
    agree = F.when(F.col("label") == F.col("rating_label"), F.col("reviews")).otherwise(0)
    return cells.select(
        "source",
        "rating_label",
        "label",
        "reviews",
        (F.col("reviews") / F.sum("reviews").over(per_rating)).alias("share"),
        (F.sum(agree).over(per_source) / F.sum("reviews").over(per_source)).alias("agreement_rate"),
    )


def title_key(c):
    t = tx.collapse_ws(F.lower(c))
    return F.regexp_replace(t, r"^(current employee - |former employee - )", "")


def job_title_sentiment(spark: SparkSession, root: str, min_reviews: int = 5) -> DataFrame:
    """Reviews, mean rating and mean score per normalised job title."""
    rows = labelled(spark, root, OF_COMPANIES).withColumn("title_key", title_key(F.col("job_title")))
    rows = rows.where(F.col("title_key").isNotNull() & (F.col("title_key") != ""))
    return (
        rows.groupBy("title_key")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("rating").alias("mean_rating"),
            F.avg("compound").alias("mean_compound"),
        )
        .where(F.col("reviews") >= min_reviews)
    )


def subreddit_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Labelled discussion comments per subreddit: count, mean score, label shares."""
    from reviewlake.plans import threads

    lexicon, modifiers = _inputs(spark, root)
    items = cut_lineage(threads.thread_upsert(spark, root).where(F.col("type") == "comment"))
    keyed = items.select(F.concat(F.lit("thread:"), "item_id").alias("review_id"), "subreddit")
    lab = labelled_of(cp.finish(cp.thread_part(items)), lexicon, modifiers).select("review_id", "compound", "label")
    return (
        keyed.join(lab, "review_id")
        .groupBy("subreddit")
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.avg("compound").alias("mean_compound"),
            _share("positive_share", "positive"),
            _share("negative_share", "negative"),
        )
    )


def video_of(review_id):
    return F.regexp_extract(review_id, r"^video:(.*):[0-9]+:[0-9]+$", 1)


def group_of():
    return F.when(F.col("source") == "video", video_of(F.col("review_id"))).otherwise(F.col("company"))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Share of each label per source and group (company, or video for comments)."""
    rows = labelled(spark, root).withColumn("grp", group_of())
    cells = rows.groupBy("source", "grp", "label").agg(F.count(F.lit(1)).alias("reviews"))
    return cells.withColumn(
        "share", F.col("reviews") / F.sum("reviews").over(W.partitionBy("source", "grp"))
    )


def engagement_weighted_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean score per source and video weighted by likes or votes."""
    rows = labelled(spark, root, WITH_ENGAGEMENT).where(F.col("engagement").isNotNull())
    rows = rows.withColumn(
        "grp", F.when(F.col("source") == "video", video_of(F.col("review_id")))
    ).withColumn("weight", F.greatest(F.col("engagement"), F.lit(0)) + 1)
    return rows.groupBy("source", "grp").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("weight").cast("bigint").alias("total_weight"),
        (F.sum(F.col("weight") * F.col("compound")) / F.sum("weight")).alias("weighted_compound"),
        F.avg("compound").alias("plain_compound"),
    )


def lexicon_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per source: tokens, lexicon-matched tokens, their share, unscored reviews."""
    lexicon, _ = _inputs(spark, root)
    clean = cp.clean_corpus(spark, root)
    terms = lexicon.where(F.col("valence").isNotNull()).select("term", F.lit(1.0).alias("valence")).distinct()
    modifiers = spark.createDataFrame([], SCHEMAS["modifiers"])
    per_review = valence_of(clean.withColumn("n", F.size(tx.tokens("clean_text"))), terms, modifiers, keep=["source", "n"])
    per_review = per_review.withColumnRenamed("matched", "m")
    return per_review.groupBy("source").agg(
        F.sum("n").cast("bigint").alias("tokens"),
        F.sum("m").cast("bigint").alias("matched"),
        F.try_divide(F.sum("m"), F.sum("n")).cast("double").alias("match_share"),
        F.count_if(F.col("m") == 0).alias("unscored_reviews"),
    )


def top_terms_by_label(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The twenty terms found in the most reviews of each label."""
    lexicon, modifiers = _inputs(spark, root)
    lab = labelled_of(cp.review_corpus(spark, root), lexicon, modifiers)
    per = (
        cp.tokens_of(lab, read_table(spark, root, "lemmas"), keep=["label"])
        .select("label", F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("label", "token")
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )
    ranked = top_n_per_group(per, ["label"], [F.desc("doc_count"), "token"], k, rank_col="rank")
    return ranked.select("label", F.col("rank").cast("int"), "token", "doc_count")
