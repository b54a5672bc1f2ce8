"""The unified review corpus, its cleaned text and its tokens.

``review_corpus`` puts the five extracted sources into one typed table:
sentinel strings become NULL, ratings become doubles and the sources' display
dates become UTC timestamps.  ``clean_corpus`` normalises the text for labelling
and models; ``review_tokens`` tokenises it, removes stop words and maps words to
base forms through the ``lemmas`` table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions import text as tx
from reviewlake.session import lookup, small_side, tune
from reviewlake.sources.tables import LOOKUP_MAX_ROWS, read_table

# Placeholder values that the sources write for a missing author, title or company.
SENTINELS = ["N/A", "Anonymous", "Null", "[deleted]", ""]

CORPUS_SCHEMA = (
    "review_id string, source string, company string, author string, job_title string, "
    "created_at timestamp, rating double, engagement bigint, text string"
)
CORPUS_COLUMNS = [c.split()[0] for c in CORPUS_SCHEMA.split(", ")]
CLEAN_COLUMNS = [
    "review_id", "source", "company", "created_at", "rating", "engagement", "clean_text",
]


def _null_sentinel(c: str):
    return F.when(~F.col(c).isin(SENTINELS), F.col(c))


def _id(*parts):
    return F.concat_ws(":", *[F.col(p).cast("string") if isinstance(p, str) else p for p in parts])


def thread_part(items: DataFrame) -> DataFrame:
    comment = F.col("type") == "comment"
    epoch_zero = F.col("created_utc") == "1970-01-01 00:00:00"
    return items.select(
        F.concat(F.lit("thread:"), F.col("item_id")).alias("review_id"),
        F.lit("thread").alias("source"),
        F.col("post_id").alias("grp"),
        F.lit(None).cast("string").alias("company"),
        F.when(comment, F.col("comment_author")).otherwise(F.col("author")).alias("author"),
        F.lit(None).cast("string").alias("job_title"),
        F.when(~epoch_zero, F.try_to_timestamp("created_utc", F.lit("yyyy-MM-dd HH:mm:ss"))).alias(
            "created_at"
        ),
        F.lit(None).cast("double").alias("rating"),
        F.when(comment, F.col("comment_score")).otherwise(F.col("score")).alias("engagement"),
        F.when(comment, F.col("comment_body"))
        .otherwise(tx.strip_ws(F.concat(F.col("title"), F.lit(" "), F.col("selftext"))))
        .alias("text"),
    )


def video_part(comments: DataFrame) -> DataFrame:
    return comments.select(
        _id(F.lit("video"), "video_id", "page_no", "pos").alias("review_id"),
        F.lit("video").alias("source"),
        F.col("video_id").alias("grp"),
        F.lit(None).cast("string").alias("company"),
        "author",
        F.lit(None).cast("string").alias("job_title"),
        tx.iso_instant(F.col("date")).alias("created_at"),
        F.lit(None).cast("double").alias("rating"),
        F.col("likes").alias("engagement"),
        F.col("full_text").alias("text"),
    )


def pros_cons_part(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        _id(F.lit("pros_cons"), "company", "page_no", "pos").alias("review_id"),
        F.lit("pros_cons").alias("source"),
        F.col("company").alias("grp"),
        "company",
        F.lit(None).cast("string").alias("author"),
        "job_title",
        F.try_to_timestamp("date", F.lit("MMM d, yyyy")).alias("created_at"),
        tx.first_number("rating").alias("rating"),
        F.lit(None).cast("bigint").alias("engagement"),
        F.col("full_text").alias("text"),
    )


def star_part(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        _id(F.lit("star"), "company", "capture_seq", "pos").alias("review_id"),
        F.lit("star").alias("source"),
        F.col("company").alias("grp"),
        "company",
        F.lit(None).cast("string").alias("author"),
        F.col("job_position").alias("job_title"),
        F.try_to_timestamp("date", F.lit("MMMM d, yyyy")).alias("created_at"),
        F.col("star_rating").alias("rating"),
        F.lit(None).cast("bigint").alias("engagement"),
        F.col("comment").alias("text"),
    )


def answer_part(answers: DataFrame) -> DataFrame:
    answered = F.regexp_extract("raw_date", r"Answered ([A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4})", 1)
    return answers.select(
        _id(F.lit("answer"), "Company", "capture_seq", "pos").alias("review_id"),
        F.lit("answer").alias("source"),
        F.col("Company").alias("grp"),
        F.col("Company").alias("company"),
        F.col("Name").alias("author"),
        F.col("Position").alias("job_title"),
        F.try_to_timestamp(answered, F.lit("MMM d, yyyy")).alias("created_at"),
        F.lit(None).cast("double").alias("rating"),
        F.lit(None).cast("bigint").alias("engagement"),
        F.col("Comment_Text").alias("text"),
    )


def finish(unified: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Sentinel strings to NULL and the corpus column types, and the columns in ``keep``."""
    return unified.select(
        "review_id",
        "source",
        _null_sentinel("company").alias("company"),
        _null_sentinel("author").alias("author"),
        _null_sentinel("job_title").alias("job_title"),
        "created_at",
        "rating",
        F.col("engagement").cast("bigint").alias("engagement"),
        "text",
        *keep,
    )


REVIEW_SOURCES = [
    "thread_captures", "video_comment_pages", "pros_cons_pages", "star_review_pages", "answer_pages",
]


#: What a new capture of each table can change the reviews of: duplicates, caps and quotas never
#: cross these groups.
GROUPS = {
    "thread_captures": "post_id",
    "video_comment_pages": "video_id",
    "pros_cons_pages": "company",
    "star_review_pages": "company",
    "answer_pages": "company",
}


def read_captures(table: str, captures: DataFrame) -> DataFrame:
    """What one capture tells without the others: thread rows, review cards, answers, or comment pages
    with their numbers of comments.  Pages are parsed here, so tables that grow keep the result."""
    from reviewlake.plans import answers, pros_cons, star_reviews, videos
    from reviewlake.sources import threads as th

    if table == "thread_captures":
        return th.thread_rows_from(th.walk_captures(captures))
    if table == "video_comment_pages":
        return videos.page_summaries(captures, keep=["payload"])
    if table == "pros_cons_pages":
        return pros_cons.page_cards(captures)
    if table == "star_review_pages":
        return star_reviews.cards_of(captures)
    if table == "answer_pages":
        return answers.answers_of(captures)
    raise ValueError(table)


def source_part(table: str, captures: DataFrame, approved: DataFrame | None = None, keep: list[str] = (), read: bool = False) -> DataFrame:
    """Corpus rows contributed by one capture table, or with ``read`` by what :func:`read_captures` has
    made of it.  With ``keep=["grp"]`` they carry their group."""
    from reviewlake.plans import answers, pros_cons, star_reviews, threads, videos

    if table == "thread_captures":
        part = thread_part(threads.upsert_from_rows(captures if read else read_captures(table, captures)))
    elif table == "video_comment_pages":
        part = video_part((videos.comments_from if read else videos.collect_comments)(captures, approved))
    elif table == "pros_cons_pages":
        part = pros_cons_part((pros_cons.reviews_of if read else pros_cons.extract_reviews)(captures))
    elif table == "star_review_pages":
        part = star_part((star_reviews.reviews_of if read else star_reviews.extract_reviews)(captures))
    elif table == "answer_pages":
        part = answer_part((answers.rows_of if read else answers.extract_answers)(captures))
    else:
        raise ValueError(table)
    return finish(part, keep)


def corpus_from(tables: dict) -> DataFrame:
    """The corpus over capture DataFrames keyed by table name (plus ``approved_videos``)."""
    parts = [source_part(t, tables[t], tables.get("approved_videos")) for t in REVIEW_SOURCES if t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def review_corpus(spark: SparkSession, root: str, sources: list[str] = REVIEW_SOURCES) -> DataFrame:
    """The extracted sources in one typed review table.  Reports on some sources only name them
    here: their filters don't reach below the extraction."""
    tune(spark)
    names = [*sources, "approved_videos"]
    return corpus_from({t: read_table(spark, root, t) for t in names})


def write_corpus(corpus: DataFrame, path: str) -> None:
    """Write the corpus as a Parquet table partitioned by source."""
    corpus.write.mode("overwrite").partitionBy("source").parquet(path)


def clean_of(corpus: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Cleaned text; empty, deleted and removed texts dropped.  ``keep`` lists
    extra corpus columns to carry along."""
    # Spark repeats the work of a plain column in a filter on it, but not that of an exploded one.
    cleaned = F.explode(F.array(tx.clean_text(F.col("text")))).alias("clean_text")
    c = corpus.where(F.col("text").isNotNull()).select("*", cleaned)
    return c.where(~F.col("clean_text").isin("", "[deleted]", "[removed]")).select(*CLEAN_COLUMNS, *keep)


def clean_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Review text normalised for labelling and models."""
    return clean_of(review_corpus(spark, root))


def tokens_of(clean: DataFrame, lemmas: DataFrame, keep: list[str] = ()) -> DataFrame:
    """``review_id, *keep, tokens``: words without edge punctuation and stop words, each
    mapped through the lemma table, in text order; empty array when none.

    Reviews are tokenised where they lie.  Only a lemma table that is too large for that, or has
    several lemmas for a term, is joined."""
    found = lookup(lemmas.select("term", "lemma"), LOOKUP_MAX_ROWS)
    if found is None:
        return _tokens_joined(clean, lemmas, keep)
    stop = frozenset(tx.STOP_WORDS)

    @F.arrow_udf("array<string>")
    def tokens(texts: pa.Array) -> pa.Array:
        lists = ([found.get(t, t) for t in tx.token_list(text or "") if t not in stop] for text in texts.to_pylist())
        return pa.array(lists, pa.list_(pa.string()))

    return clean.select("review_id", *keep, tokens("clean_text").alias("tokens"))


def _tokens_joined(clean: DataFrame, lemmas: DataFrame, keep: list[str] = ()) -> DataFrame:
    """A review without tokens keeps a NULL row, and its first row has the ``keep`` columns, so
    nothing is joined back."""
    toks = clean.select("review_id", *keep, F.posexplode_outer(tx.tokens(F.col("clean_text"))).alias("i", "t"))
    toks = toks.withColumn("t", F.when(~F.col("t").isin(tx.STOP_WORDS), F.col("t")))
    lemma = small_side(lemmas.select(F.col("term").alias("t"), "lemma"), LOOKUP_MAX_ROWS)
    mapped = toks.join(lemma, "t", "left").select(
        "review_id",
        *[F.when(F.coalesce("i", F.lit(0)) == 0, F.col(k)).alias(k) for k in keep],
        F.when(F.col("t").isNotNull(), F.struct("i", F.coalesce("lemma", "t").alias("w"))).alias("e"),
    )
    lists = mapped.groupBy("review_id").agg(
        *[F.first(k, ignorenulls=True).alias(k) for k in keep], F.array_sort(F.collect_list("e")).alias("es")
    )
    return lists.select("review_id", *keep, F.transform("es", lambda e: e["w"]).alias("tokens"))


def review_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per cleaned review after stop-word removal and lemma mapping."""
    return tokens_of(clean_corpus(spark, root), read_table(spark, root, "lemmas"))


def changed_reviews(table: str, arrivals: DataFrame, landed: str, approved: DataFrame, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Land what new captures of ``table`` tell at ``landed``; returns the groups that they belong to and
    all reviews of these groups, each with its group."""
    from reviewlake.session import cut_lineage
    from reviewlake.sources import grouped

    if table == "thread_captures":  # a thread's id is only known once its page is read
        groups, history = grouped.add_captures(cut_lineage(read_captures(table, arrivals)), landed, GROUPS[table], buckets)
    else:
        groups, history = grouped.add_captures(arrivals, landed, GROUPS[table], buckets, read=partial(read_captures, table))
    return groups, source_part(table, history, approved, keep=["grp"], read=True)


def update_corpus(spark: SparkSession, path: str, captures: dict[str, DataFrame], approved: DataFrame, buckets: int = 256) -> dict[str, list[int]]:
    """Merge new captures, keyed by table name, into the corpus kept at ``path``.

    Only threads, videos and companies with new captures are extracted again, and only buckets in
    which their reviews change are written.  A run over captures that were merged before changes
    nothing, so a failed run is simply repeated.  ``buckets`` is the number that new tables get.  Returns the
    buckets written for each table.
    """
    from reviewlake.sources import grouped

    tune(spark)

    def merge(table):
        groups, reviews = changed_reviews(table, captures[table], f"{path}/landed/{table}", approved, buckets)
        return grouped.replace_groups(reviews, f"{path}/reviews/{table}", groups, buckets)

    # The tables don't depend on each other, so the small jobs of one fill the gaps of the next.
    with ThreadPoolExecutor(max(1, len(captures))) as pool:
        return dict(zip(captures, pool.map(merge, captures)))


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """The corpus that :func:`update_corpus` keeps at ``path``."""
    from reviewlake.sources import grouped

    schema = T.StructType.fromDDL(CORPUS_SCHEMA)
    parts = [grouped.current(spark, f"{path}/reviews/{table}", schema) for table in REVIEW_SOURCES]
    return reduce(DataFrame.unionByName, parts).select(*CORPUS_COLUMNS)
