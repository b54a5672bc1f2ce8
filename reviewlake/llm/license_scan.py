"""Licences of documents, by the digest of their canonical text.

Canonical text: lower case, without copyright lines, each run of punctuation and blanks as
one space, and one spelling for words that licences write in several ways.  The digests of
whole documents, and of each of their lines for one-line notices, are looked up in the
digests of known licences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.license_texts import KNOWN

#: Spellings and what they count as, wherever the letters stand ("sublicences" as "sublicenses").
EQUIVALENT = {
    "licence": "license",
    "organisation": "organization",
    "authoris": "authoriz",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "honour": "honor",
    "whilst": "while",
    "merchantibility": "merchantability",
    "copyright owner": "copyright holder",
    "https": "http",
}
_COPYRIGHT_LINE = r"^\W*(copyright|\(c\)|©)(?=\W)(?=.*(\d{4}|\(c\)|©|<|\[))|^\W*all rights reserved\W*$"


def canonical_line(line):
    """A line's words in canonical form with single spaces; "" for a copyright line."""
    line = F.lower(line)
    words = F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))
    for old, new in EQUIVALENT.items():
        words = F.replace(words, F.lit(old), F.lit(new))
    return F.when(F.rlike(line, F.lit(_COPYRIGHT_LINE)), "").otherwise(words)


def _lines(text):
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"[\n\r]"), canonical_line)


def _whole(lines):
    return F.array_join(F.filter(lines, lambda x: x != ""), " ")


def known_digests(licenses: DataFrame, name_col: str, text_col: str) -> DataFrame:
    """``license``, ``license_digest``: one row per digest; of names with the same text the first."""
    whole = _whole(_lines(F.col(text_col)))
    return (
        licenses.select(F.col(name_col).alias("license"), whole.alias("t"))
        .where("t <> ''")
        .groupBy(F.sha2("t", 256).alias("license_digest"))
        .agg(F.min("license").alias("license"))
    )


def scan_licenses(docs: DataFrame, id_col: str, text_col: str, licenses: DataFrame | None = None) -> DataFrame:
    """One row per id: ``id``, ``text_license``, ``notices``, ``n_notices``.

    ``text_license`` is the licence that the whole text is, else null.  ``notices`` lists the
    licences that single lines name, sorted, and ``n_notices`` counts these lines.
    ``licenses`` (``license``, ``text``) replaces the built-in texts.  Rows with the same id
    are taken together, null being an id of its own.  Null and empty texts match nothing.
    """
    if licenses is None:
        licenses = docs.sparkSession.createDataFrame(KNOWN, "license string, text string")
    known = known_digests(licenses, "license", "text")
    lines = docs.select(F.col(id_col).alias("id"), _lines(F.col(text_col)).alias("lines"))
    units = lines.select(
        "id",
        F.explode(
            F.concat(
                F.array(F.struct(F.lit(True).alias("whole"), F.sha2(_whole(F.col("lines")), 256).alias("digest"))),
                F.transform(F.filter("lines", lambda x: x != ""), lambda x: F.struct(F.lit(False).alias("whole"), F.sha2(x, 256).alias("digest"))),
            )
        ).alias("unit"),
    )
    found = units.join(known, F.col("unit.digest") == F.col("license_digest"), "left")
    notice = F.when(~F.col("unit.whole"), F.col("license"))
    return found.groupBy("id").agg(
        F.min(F.when(F.col("unit.whole"), F.col("license"))).alias("text_license"),
        F.array_sort(F.collect_set(notice)).alias("notices"),
        F.count(notice).alias("n_notices"),
    )
