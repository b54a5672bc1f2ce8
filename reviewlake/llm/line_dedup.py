"""Lines that several documents share stay only in the first of them.

A pair of Bloom filters finds the lines that may be in more than one document.  Only those
are shuffled, to confirm them by a 128-bit hash and to find the document that keeps each.
A filter has a bounded size: with more lines than it is made for, more of them are shuffled,
and the result is the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm import bloom
from reviewlake.session import cut_lineage

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _line_hashes(text, min_chars: int):
    """Two hashes for each line of a text, null for a line whose key is too short."""
    # lower() is faster, and the same for texts in ASCII; it would also change letters beyond A-Z.
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    both = lambda k: F.when(
        F.char_length(k) >= min_chars, F.struct(F.xxhash64(k).alias("h"), F.xxhash64(F.lit("line"), k).alias("g"))
    )
    return F.transform(F.transform(F.split(lowered, "\n"), lambda line: F.btrim(line, F.lit(BLANKS))), both)


def dedup_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int = 10, counts: bool = False) -> DataFrame:
    """``docs`` with the repeated lines taken out of its texts.

    A line's key is the line without blanks at its ends, with A-Z in lower case.  Where at
    least two documents hold a key of ``min_chars`` characters or more, all its lines go
    except those in the document with the smallest id.  Rows with the same id are one
    document; a null id comes last.  A null or empty text is one empty line and becomes "".
    With ``counts``, ``n_lines`` (before) and ``n_dropped`` are added, in place of columns of
    these names.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = cut_lineage(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), _line_hashes(text, min_chars).alias("lines"))
    )
    total = lines.agg(F.sum(F.size("lines"))).first()[0] or 0
    hashes = lines.select(F.array_distinct("lines.h").alias("h"))
    again = spark.sparkContext.broadcast(bloom.seen(hashes, bloom.bits_for(total), again=True))

    def suspects(batches):
        for batch in batches:
            found = batch.column(2)
            at = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
            place = np.arange(len(at)) - np.repeat(found.offsets.to_numpy()[:-1] - found.offsets[0].as_py(), np.diff(found.offsets.to_numpy()))
            line = found.flatten()
            h, g = line.flatten()
            keep = np.flatnonzero(line.is_valid().to_numpy(zero_copy_only=False))
            keep = keep[bloom.has(again.value, h.take(pa.array(keep)).to_numpy())]
            row, take = pa.array(at[keep]), pa.array(keep)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), pa.array(place[keep].astype(np.int32)), h.take(take), g.take(take)],
                ["id", "text_hash", "place", "h", "g"],
            )

    schema = T.StructType(
        [lines.schema["id"], T.StructField("text_hash", T.LongType()), T.StructField("place", T.IntegerType()), T.StructField("h", T.LongType()), T.StructField("g", T.LongType())]
    )
    seen = cut_lineage(lines.mapInArrow(suspects, schema).withColumn("doc", F.struct(F.col("id").isNull().alias("no_id"), "id")))
    shared = seen.groupBy("h", "g").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where(~F.col("first").eqNullSafe(F.col("last")))
    drops = (
        seen.join(shared.select("h", "g", "first"), ["h", "g"])
        .where(~F.col("doc").eqNullSafe(F.col("first")))
        .groupBy(F.col("id").alias("drop_id"), F.col("text_hash").alias("drop_hash"))
        .agg(F.collect_set("place").alias("places"))
    )
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
        F.col(id_col).alias("id"),
        F.xxhash64(text).alias("text_hash"),
        F.split(text, "\n").alias("lines"),
    )
    joined = rows.join(drops, F.col("id").eqNullSafe(F.col("drop_id")) & (F.col("text_hash") == F.col("drop_hash")), "left")
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("places"))
    kept = F.when(F.col("places").isNull(), F.col("lines")).otherwise(F.transform(stay, lambda i: F.get("lines", i)))
    names = [c for c in docs.columns if not (counts and c in ("n_lines", "n_dropped"))]
    out = [F.array_join(kept, "\n").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in names]
    dropped = F.when(F.col("places").isNull(), 0).otherwise(F.size("places"))
    extra = [F.size("lines").cast("long").alias("n_lines"), dropped.cast("long").alias("n_dropped")]
    return joined.select(*out, *(extra if counts else []))
