"""Funnels and page progress that count cards in one pass, on made-up cards."""

from pyspark.sql import functions as F

from reviewlake.plans import answers, pros_cons, star_reviews


def test_star_review_funnel(spark):
    long, other = "x" * 10, "y" * 10
    cards = [("a", 0, long), ("a", 1, long), ("a", 2, other), ("a", 3, "short"), ("a", 4, None), ("none", None, None)]
    df = spark.createDataFrame(cards, "company string, pos int, comment string")
    got = {r.company: tuple(r)[1:] for r in star_reviews.funnel_of(df, min_chars=10, cap=1).collect()}
    assert got == {"a": (5, 1, 1, 1, 1, 1), "none": (0, 0, 0, 0, 0, 0)}


def test_funnels_agree_with_the_saved_rows(spark, sf001):
    stars = star_reviews.star_reviews(spark, sf001).groupBy("company").count()
    funnel = star_reviews.star_review_funnel(spark, sf001).where("saved > 0").select("company", "saved")
    assert sorted(map(tuple, stars.collect())) == sorted(map(tuple, funnel.collect()))
    rows = answers.answer_rows(spark, sf001).groupBy("Company").count()
    funnel = answers.answer_filter_funnel(spark, sf001)
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, funnel.where("saved > 0").select("company", "saved").collect()))
    assert funnel.where("answers <> promoted + bot + duplicates + saved").isEmpty()


def test_page_progress_uses_the_first_capture_with_cards(spark, sf001):
    words = "one two three"
    cards = [("a", 1, 5, 1, 0, words, None), ("a", 1, 7, 2, 0, words, words), ("a", 2, 8, 2, 0, words, ""), ("a", 2, 8, 2, 1, "", ""), ("a", 3, 9, 0, None, None, None)]
    df = spark.createDataFrame(cards, "company string, page_no int, capture_seq int, n_cards int, pos int, pros string, cons string")
    assert sorted(map(tuple, pros_cons.page_progress_of(df, min_words=3).collect())) == [("a", 1, 1, 1), ("a", 2, 1, 2)]
    saved = pros_cons.pros_cons_reviews(spark, sf001).count()
    assert pros_cons.page_progress(spark, sf001).agg(F.sum("added")).first()[0] == saved
