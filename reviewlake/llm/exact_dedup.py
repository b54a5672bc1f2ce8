"""Exact copies against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A new batch is first reduced to one
row per digest, then sort-merge anti-joined with the index, and what is left is appended.
The index side of these joins needs no shuffle, and running a batch again adds nothing.

Two texts are equal when they are the same after every blank character (space, tab, line
feed, vertical tab, form feed, carriage return) is deleted.  A null text counts as empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.session import cut_lineage

BLANKS = " \t\n\x0b\f\r"


class DigestIndex:
    """The table ``table``, made by the first batch.  ``buckets`` should grow with the number
    of distinct texts the index will hold: about one per 10 million."""

    def __init__(self, spark: SparkSession, table: str, buckets: int = 32):
        self.spark, self.table, self.buckets = spark, table, buckets

    def add(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """One row per row of ``docs``: ``id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

        ``keep_id`` is the id the index holds for the text.  Of equal texts that are new, the
        one with the most characters stays, then that with the smallest id, null last, then
        any one of the rows that repeat an id.  ``kept`` says whether the row is the document that
        the index holds, so a batch that is added again, after a failure too, gives the same
        result.  ``group_size`` counts the equal rows of this batch.  Columns of ``docs`` other than the two named are not read.
        """
        text = F.coalesce(F.col(text_col), F.lit(""))
        rows = cut_lineage(
            docs.select(
                F.col(id_col).alias("id"),
                F.unhex(F.sha2(F.translate(text, BLANKS, ""), 256)).alias("digest"),
                F.char_length(text).alias("length"),
                F.monotonically_increasing_id().alias("row"),
            )
        )
        order = F.struct((-F.col("length")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id", "row")
        groups = cut_lineage(rows.groupBy("digest").agg(F.min(order).alias("best"), F.count("*").alias("group_size")))
        best = groups.select("digest", F.col("best.id").alias("keep_id"))
        if not self.spark.catalog.tableExists(self.table):
            self._append(best.limit(0))
        self._append(cut_lineage(best.join(self.spark.table(self.table).hint("merge"), "digest", "left_anti")))
        # A written copy: a digest that many rows share can then be split in the last join.
        held = cut_lineage(groups.join(self.spark.table(self.table).hint("merge"), "digest"))
        is_best = F.col("row") == F.col("best.row")
        return rows.join(held, "digest").select(
            "id",
            "keep_id",
            "group_size",
            (F.col("id").eqNullSafe(F.col("keep_id")) & (is_best | ~F.col("best.id").eqNullSafe(F.col("keep_id")))).alias("kept"),
            F.lower(F.hex("digest")).alias("digest"),
        )

    def _append(self, new: DataFrame) -> None:
        (
            new.repartition(self.buckets, "digest")
            .write.bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .mode("append")
            .saveAsTable(self.table)
        )

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")


def exact_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``DigestIndex.add`` for one table on its own, with an index that is dropped afterwards."""
    index = DigestIndex(docs.sparkSession, f"text_digests_{uuid.uuid4().hex}")
    try:
        return index.add(docs, id_col, text_col)
    finally:
        index.drop()
