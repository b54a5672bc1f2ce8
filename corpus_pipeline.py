"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before has kept and returns those it keeps.
``run`` writes every stage's result as Parquet in the shared folder and reads it again, so a
failure repeats one stage at most, and the results can be looked at afterwards.

Null and empty texts are documents without words: they pass all stages but the last, which takes
words and so leaves them out.  Empty tables give empty results.  Rows that repeat others are
documents of their own.  Columns beside those of ``documents`` stay, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import benchmark_leaks, importance, jobs, line_dedup, similar_texts, source_mix
from reviewlake.session import cut_lineage, scratch_path, tune
from reviewlake.sources.tables import table_path


def _free(docs: DataFrame, name: str) -> str:
    """``name``, or with underscores before it, so that no column of ``docs`` has it."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name = f"_{name}"
    return name


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling draws; labelled good documents are its target."""
    tune(spark)
    _, least, ratios = importance.resample(docs, "doc_id", "text", jobs.good_labels(spark, sf_dir))
    if least is None:
        return docs
    weight = _free(docs, "log_weight")
    weighed = importance.with_log_weight(docs, "text", ratios, weight)
    return weighed.where(importance.gumbel_key(F.col(weight), F.col("doc_id")) >= least).drop(weight)


def first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that a document with a smaller id has too."""
    tune(spark)
    return line_dedup.dedup_lines(docs, "doc_id", "text").withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are similar, directly or through others, that with the smallest id.

    Rows that repeat both id and text are one document.
    """
    tune(spark)
    name = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = similar_texts.similar_groups(docs.select(name.alias("id"), "text"), "id", "text")
    stay_id, stay_hash = _free(docs, "stay_id"), _free(docs, "stay_hash")
    stay = groups.where("id = component_id").select(F.col("id.doc_id").alias(stay_id), F.col("id.text_hash").alias(stay_hash))
    same = F.col("doc_id").eqNullSafe(F.col(stay_id)) & (F.xxhash64("text") == F.col(stay_hash))
    return docs.join(stay, same, "left_semi")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    items = tune(spark).read.parquet(table_path(sf_dir, "benchmark"))
    found = benchmark_leaks.benchmark_passages(docs, "doc_id", "text", items, "item_id", "text")
    leak_id = _free(docs, "leak_id")
    found = cut_lineage(found.select(F.col("id").alias(leak_id)).distinct())
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(leak_id)), "left_anti")


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes words of, with ``taken``, their number; sources weigh 1, 2, 3
    in turn."""
    tune(spark)
    sources, words = _free(docs, "sources"), _free(docs, "words")
    sized = docs.withColumns({sources: F.array("source"), words: jobs.text_words("text")})
    mixed = source_mix.mix_sources(sized, "doc_id", sources, words, jobs.rising_weights)
    return mixed.where("taken > 0").drop(sources, words)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", first_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the table ``documents`` in ``sf_dir``."""
    path = scratch_path(spark, "pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
