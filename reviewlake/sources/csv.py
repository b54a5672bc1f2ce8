"""Headed CSV exchange files.

Text columns hold commas, quotes, newlines and edge spaces, so every writer
doubles quotes, keeps whitespace and writes empty strings as ``""``; readers
use a declared schema and multi-line records.  Outputs are Spark folders of
part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOM = "﻿"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV (for example the curated video list), with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .option("nullValue", "\0")  # what a missing value is read as; by default "" is taken for one too
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, skip_empty: bool = True) -> bool:
    """Overwrite ``path`` with a headed CSV; returns False (writing nothing) when
    ``df`` is empty and ``skip_empty`` is set."""
    if skip_empty and df.isEmpty():
        return False
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    return True


def append_csv(df: DataFrame, path: str) -> bool:
    """Append a non-empty page of rows; every part file carries its own header."""
    if df.isEmpty():
        return False
    df.write.mode("append").options(**_WRITE_OPTIONS).csv(path)
    return True


def write_csv_with_bom(df: DataFrame, path: str) -> bool:
    """UTF-8 CSV whose first header name starts with a byte-order mark, so
    spreadsheet tools detect the encoding; skipped when empty."""
    first = df.columns[0]
    return write_csv(df.withColumnRenamed(first, BOM + first), path)
