"""The stages of the pipeline on made-up documents with odd rows and columns."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, log_weight int, stay_id int, stay_hash int, leak_id int, sources int, words int"


@pytest.fixture
def folder(spark, tmp_path):
    rnd = random.Random(9)
    text = lambda n: " ".join(f"w{rnd.randrange(5000)}" for _ in range(n))
    item, shared = text(60), text(80)
    texts = [text(60) for _ in range(30)] + [shared, shared + " end", f"{text(20)} {item} {text(20)}", None, "", text(30000)]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), 1, 2, 3, 4, 5, 6) for i, t in enumerate(texts)] + [(99, None, None, None, None, 1, 2, 3, 4, 5, 6)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(8)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == docs.schema.names
        left = {r.doc_id for r in kept.select("doc_id").collect()}
        gone.append({r.doc_id for r in docs.select("doc_id").collect()} - left)
    assert gone == [set(), set(), {31}, {32}]
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in mixed} <= set(range(36)) - {31, 32, 33, 34} and all(r.taken > 0 and r.stay_id == 2 for r in mixed)


def test_no_documents(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
