"""The operators of this package over the document tables of a folder.

Every job is a function of the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``labels.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import benchmark_leaks as leaks
from reviewlake.llm import (
    exact_dedup,
    importance,
    license_scan,
    line_dedup,
    ngram_model,
    secret_scan,
    similar_texts,
    source_divergence,
    source_mix,
    vector_search,
    warc,
)
from reviewlake.session import cut_lineage, scratch_path, tune
from reviewlake.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tune(spark).read.parquet(table_path(root, name))


def license_matches(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the licence that it is, and the licences that its lines name."""
    docs = _table(spark, root, "documents")
    return license_scan.scan_licenses(docs, "doc_id", "text").withColumnRenamed("id", "doc_id")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the document that stays of those with an equal text, and how many there are."""
    found = exact_dedup.exact_copies(_table(spark, root, "documents"), "doc_id", "text")
    return found.withColumnsRenamed({"id": "doc_id", "digest": "text_sha256"})


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines, lines dropped because an earlier document has them, digest of the rest."""
    kept = line_dedup.dedup_lines(_table(spark, root, "documents").select("doc_id", "text"), "doc_id", "text", counts=True)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages to WARC archives in the shared folder, read them back, and say per page
    whether its capture is a response or revisits that of an earlier page."""
    path = scratch_path(spark, "warc")
    warc.write_captures(_table(spark, root, "pages"), path, "page_id", "url", "html", date="2024-01-01T00:00:00Z")
    captures = warc.assemble_captures(warc.read_records(spark, path))
    page_id = F.regexp_extract(F.col("metadata.payload").cast("string"), r"page-id: (-?\d+)", 1)
    pages = cut_lineage(
        captures.select(
            page_id.try_cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type")
        )
    )
    whole = pages.where("record_type = 'response'").groupBy("payload_digest").agg(
        F.min("page_id").alias("response_id"), F.first("payload_bytes").alias("bytes")
    )
    revisit = F.col("record_type") == "revisit"
    return pages.join(whole, "payload_digest").select(
        "page_id",
        F.when(revisit, F.col("bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.when(revisit, F.col("response_id")).alias("refers_to"),
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    docs = _table(spark, root, "documents")
    sized = docs.select("doc_id", F.array("source").alias("sources"), text_words("text").alias("size"))
    mixed = source_mix.mix_sources(cut_lineage(sized), "doc_id", "sources", "size", rising_weights)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def rising_weights(sources: list) -> list[int]:
    """1, 2, 3 and again from 1, in the order of the sources."""
    return [k % 3 + 1 for k in range(len(sources))]


def text_words(text: str):
    """Number of words, which are parted by ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def good_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled ids; good are those of good quality that are not toxic."""
    toxic = F.coalesce(F.col("toxic") == 1, F.lit(False))
    good = (F.col("quality") == 1) & ~toxic
    return _table(spark, root, "labels").select(F.col("doc_id").alias("id"), good.alias("good"), toxic.alias("toxic"))


def quality_selection(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the log of its importance weight, its key with noise, and whether it is drawn."""
    keys, least, _ = importance.resample(_table(spark, root, "documents"), "doc_id", "text", good_labels(spark, root))
    kept = F.lit(True) if least is None else F.col("key") >= least
    return keys.select(F.col("id").alias("doc_id"), "log_weight", "key", kept.alias("kept"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and similarity of its best match."""
    docs, items = _table(spark, root, "documents"), _table(spark, root, "benchmark")
    return leaks.benchmark_passages(docs, "doc_id", "text", items, "item_id", "text").withColumnRenamed("id", "doc_id")


def secret_places(spark: SparkSession, root: str) -> DataFrame:
    """Per document: matches of each fixed pattern, their digest, and the places of all secrets."""
    found = secret_scan.find_secrets(_table(spark, root, "documents"), "doc_id", "text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.MODEL)
    return found.select(
        F.col("id").alias("doc_id"), *map(count, secret_scan.PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its log10 probability under a model of word pairs and, to compare, under
    plain word counts.  A fifth of the documents, by their id's checksum, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored, words = ngram_model.score_texts(_table(spark, root, "documents"), "doc_id", "text", held_out)
    smoothed = math.log10(words.tokens + 0.5 * (words.distinct + 1))
    return scored.select(
        F.col("id").alias("doc_id"),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * smoothed).alias("base_score"),
        "score",
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its distinct shingles, and the smallest id of the documents it is linked with."""
    return similar_texts.similar_groups(_table(spark, root, "documents"), "doc_id", "text").withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For each hundredth vector: the ten others with the largest inner products."""
    return vector_search.nearest(_table(spark, root, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0, k=10)


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """Per language and source: how its use of words differs from that of the other sources, and
    which terms it has more of than the language."""
    return source_divergence.audit_sources(_table(spark, root, "documents"), "text", "lang", "source")
