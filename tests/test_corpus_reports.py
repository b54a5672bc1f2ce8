"""Reports on the whole corpus."""

from reviewlake.plans.corpus_reports import repeated_texts

ROWS = "clean_text string, source string, company string, review_id string"


def test_texts_of_several_sources_or_companies(spark):
    """No company is a value of its own; rows that repeat each other count as reviews."""
    rows = [
        ("both sites", "star", "a", "r2"), ("both sites", "answer", "a", "r1"), ("both sites", "answer", "a", "r1"),
        ("two companies", "star", "b", "r3"), ("two companies", "star", "a", "r4"),
        ("with and without", "answer", None, "r5"), ("with and without", "answer", "a", None),
        ("no company", "thread", None, "r6"), ("no company", "video", None, "r7"),
        ("one place", "star", "a", "r8"), ("one place", "star", "a", "r9"),
        ("one place without company", "video", None, "r10"), ("one place without company", "video", None, "r11"),
    ]
    found = repeated_texts(spark.createDataFrame(rows, ROWS).repartition(3))
    assert {tuple(map(str, r)) for r in found.collect()} == {
        ("both sites", "3", "['answer', 'star']", "1", "r1"),
        ("two companies", "2", "['star']", "2", "r3"),
        ("with and without", "2", "['answer']", "1", "r5"),
        ("no company", "2", "['thread', 'video']", "0", "r6"),
    }


def test_repeated_texts_are_shuffled_once(spark):
    plan = repeated_texts(spark.createDataFrame([], ROWS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Expand" not in plan
