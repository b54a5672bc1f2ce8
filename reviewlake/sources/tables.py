"""The capture tables and lexicon tables, read with declared schemas.

Collection jobs hand over one Parquet table per source.  ``root`` is the folder
that holds them as ``<root>/<name>.parquet``; every job takes it as an argument.
Reading with an explicit schema keeps column types stable whatever the writer
inferred, and lets Catalyst prune the large payload columns from scans that do
not need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CAPTURED = [
    T.StructField("capture_seq", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("captured_at", T.TimestampType()),
]

SCHEMAS: dict[str, T.StructType] = {
    "video_comment_pages": T.StructType(
        [
            T.StructField("capture_seq", T.LongType()),
            T.StructField("video_id", T.StringType()),
            T.StructField("page_no", T.IntegerType()),
            T.StructField("page_token", T.StringType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("captured_at", T.TimestampType()),
            T.StructField("payload", T.StringType()),
        ]
    ),
    "video_search_captures": T.StructType(
        [
            T.StructField("capture_seq", T.LongType()),
            T.StructField("query", T.StringType()),
            *_CAPTURED[1:],
            T.StructField("payload", T.StringType()),
        ]
    ),
    "approved_videos": T.StructType(
        [
            T.StructField("keep", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("video_id", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("channel", T.StringType()),
            T.StructField("url", T.StringType()),
        ]
    ),
    "thread_captures": T.StructType(
        [
            T.StructField("capture_seq", T.LongType()),
            T.StructField("thread_url", T.StringType()),
            *_CAPTURED[1:],
            T.StructField("payload", T.StringType()),
        ]
    ),
    "pros_cons_pages": T.StructType(
        [
            T.StructField("capture_seq", T.LongType()),
            T.StructField("company", T.StringType()),
            T.StructField("page_no", T.IntegerType()),
            T.StructField("url", T.StringType()),
            *_CAPTURED[1:],
            T.StructField("html", T.StringType()),
        ]
    ),
    "star_review_pages": T.StructType(
        [
            T.StructField("capture_seq", T.LongType()),
            T.StructField("company", T.StringType()),
            T.StructField("url", T.StringType()),
            T.StructField("page_no", T.IntegerType()),
            *_CAPTURED[1:],
            T.StructField("html", T.StringType()),
        ]
    ),
    "answer_pages": T.StructType(
        [
            T.StructField("capture_seq", T.LongType()),
            T.StructField("company", T.StringType()),
            T.StructField("url", T.StringType()),
            *_CAPTURED[1:],
            T.StructField("html", T.StringType()),
        ]
    ),
    "lexicon": T.StructType(
        [
            T.StructField("term", T.StringType()),
            T.StructField("valence", T.DoubleType()),
            T.StructField("polarity", T.DoubleType()),
            T.StructField("subjectivity", T.DoubleType()),
        ]
    ),
    "modifiers": T.StructType(
        [
            T.StructField("term", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("weight", T.DoubleType()),
        ]
    ),
    "lemmas": T.StructType(
        [T.StructField("term", T.StringType()), T.StructField("lemma", T.StringType())]
    ),
}

# Capture tables and the column that names the request a page belongs to.
CAPTURE_TABLES = {
    "thread_captures": "thread_url",
    "video_search_captures": "query",
    "video_comment_pages": "video_id",
    "pros_cons_pages": "company",
    "star_review_pages": "company",
    "answer_pages": "company",
}

# Small lookup tables; they do not grow with the captures.  Broadcasts of these
# are still guarded by a row-count check (see ``session.small_side``).
LOOKUP_MAX_ROWS = 100_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).thread_captures`` etc."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
