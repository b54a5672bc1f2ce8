import pytest

from reviewlake.plans import corpus as cp
from reviewlake.plans import sentiment as st
from reviewlake.plans import videos
from reviewlake.sources.pages import star_cards
from reviewlake.sources.tables import SCHEMAS


@pytest.fixture
def tables(spark):
    clean = spark.createDataFrame(
        [("a", "not very good, (bad) days"), ("b", "good good"), ("c", "..."), ("d", "hardly ever so good"), ("e", None)],
        "review_id string, clean_text string",
    )
    lexicon = spark.createDataFrame([("good", 2.0, None, None), ("bad", -2.5, None, None), ("ever", None, 0.1, 0.1)], SCHEMAS["lexicon"])
    modifiers = spark.createDataFrame([("not", "negator", -0.5), ("hardly", "negator", -0.25), ("very", "intensifier", 0.5), ("so", "intensifier", None)], SCHEMAS["modifiers"])
    lemmas = spark.createDataFrame([("days", "day")], SCHEMAS["lemmas"])
    return clean, lexicon, modifiers, lemmas


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_reviews_are_scored_and_tokenised_without_a_shuffle(tables, capsys):
    clean, lexicon, modifiers, lemmas = tables
    assert "Exchange" not in plan_of(st.valence_of(clean, lexicon, modifiers), capsys)
    assert "Exchange" not in plan_of(cp.tokens_of(clean, lemmas), capsys)


def test_joined_tables_give_the_same_scores_and_tokens(spark, tables):
    clean, lexicon, modifiers, lemmas = tables
    twice = [("unused", 1.0, None, None)] * 2
    joined = st.valence_of(clean, lexicon.union(spark.createDataFrame(twice, SCHEMAS["lexicon"])), modifiers, keep=["clean_text"])
    scored = st.valence_of(clean, lexicon, modifiers, keep=["clean_text"])
    assert sorted(scored.collect()) == sorted(joined.collect())
    assert {r.review_id: (r.valence_sum, r.matched) for r in scored.collect()} == {
        "a": (-1.25 + 1.25, 2), "b": (4.0, 2), "c": (0.0, 0), "d": (-0.5, 1), "e": (0.0, 0),
    }
    many = lemmas.union(spark.createDataFrame([("unused", "x"), ("unused", "y")], SCHEMAS["lemmas"]))
    tokens = cp.tokens_of(clean, lemmas, keep=["clean_text"])
    assert sorted(tokens.collect()) == sorted(cp.tokens_of(clean, many, keep=["clean_text"]).collect())


def test_pages_of_one_file_are_read_by_many_tasks(spark, tmp_path):
    rows = [(i, "Example Co", None, 1, 200, None, "<html></html>") for i in range(200)]
    spark.createDataFrame(rows, SCHEMAS["star_review_pages"]).coalesce(1).write.parquet(str(tmp_path / "pages"))
    pages = spark.read.schema(SCHEMAS["star_review_pages"]).parquet(str(tmp_path / "pages"))
    assert star_cards(pages).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_each_text_is_cleaned_once(spark, capsys):
    corpus = spark.createDataFrame([("a", "<b>Fine</b>  here"), ("b", "[deleted]"), ("c", None), ("d", " <br> ")], "review_id string, text string")
    corpus = corpus.selectExpr("*", *[f"null AS {c}" for c in cp.CORPUS_COLUMNS if c not in corpus.columns])
    clean = cp.clean_of(corpus).select("review_id", "clean_text")
    assert [tuple(r) for r in clean.collect()] == [("a", "fine here")]
    assert plan_of(clean, capsys).count("https?://") == 1


def test_payloads_are_read_once_for_their_comments(spark, capsys):
    pages = spark.createDataFrame([], SCHEMAS["video_comment_pages"])
    plan = spark.createDataFrame([], "capture_seq long, video_id string, page_no int, n_items int, need long, is_stop boolean")
    comments = videos.comments_of(videos.taken_comments(pages, plan)).select("full_text")
    assert plan_of(comments, capsys).count("from_json") == 1
