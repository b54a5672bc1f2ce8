"""Column helpers on both sides of their thresholds and on odd inputs."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlake.functions import text as tx


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_word_count_uses_python_whitespace(spark):
    assert one(spark, tx.word_count, "") == 0
    assert one(spark, tx.word_count, None) == 0
    assert one(spark, tx.word_count, "a b") == 2
    assert one(spark, tx.word_count, "a​b") == 1  # zero-width space is not whitespace
    assert one(spark, tx.word_count, " one two\tthree\nfour  five ") == 5


def test_first_number(spark):
    assert one(spark, tx.first_number, "4.0 out of 5 stars") == 4.0
    assert one(spark, tx.first_number, "5 stars") == 5.0
    assert one(spark, tx.first_number, "4,5 stars") == 4.0
    assert one(spark, tx.first_number, "N/A") is None
    assert one(spark, tx.first_number, None) is None


def test_compose_review(spark):
    df = spark.createDataFrame([("N/A", "a", "b")], "h string, p string, c string")
    assert df.select(tx.compose_review("h", "p", "c")).first()[0] == "N/A. Pros: a. Cons: b"


def test_from_first_digit(spark):
    assert one(spark, tx.from_first_digit, "Updated 3y") == "3y"
    assert one(spark, tx.from_first_digit, "Answered Jan 5, 2020") == "5, 2020"
    assert one(spark, tx.from_first_digit, "Mon") == "Mon"
    assert one(spark, tx.from_first_digit, "Answered 5 Jan\nnext line") == "5 Jan"


def test_strip_marker(spark):
    assert one(spark, tx.strip_marker, "a(more)b (more)") == "ab"


def test_json_endpoint(spark):
    assert one(spark, tx.json_endpoint, "https://example.com/a//") == "https://example.com/a.json"
    assert one(spark, tx.json_endpoint, "https://example.com/a.json") == "https://example.com/a.json"
    assert one(spark, tx.json_endpoint, "https://example.com/a/?sort=top") == "https://example.com/a/?sort=top.json"


def test_next_offset_url(spark):
    f = tx.next_offset_url
    assert one(spark, f, "/r") == "/r?start=20"
    assert one(spark, f, "/r?x=1") == "/r?x=1&start=20"
    assert one(spark, f, "/r?start=20") == "/r?start=40"
    assert one(spark, f, "/r?start=") is None


def test_offset_and_page_urls(spark):
    df = spark.createDataFrame([("/c?x=1&start=40", "/c-Reviews_P7.htm", 3)], "a string, b string, p int")
    r = df.select(tx.offset_url("a", F.lit(40)), tx.page_url("b", F.col("p"))).first()
    assert tuple(r) == ("/c?x=1&start=40", "/c-Reviews_P3.htm")


def test_summary_line(spark):
    df = spark.createDataFrame([(12345, 7, "x" * 60), (-1234, 0, None)], "s long, n long, t string")
    got = [r[0] for r in df.select(tx.summary_line("s", "n", "t")).collect()]
    assert got == ["12,345 pts | 7 comments | " + "x" * 50 + "...", None]


def test_clean_text(spark):
    assert one(spark, tx.clean_text, "  Visit HTTPS://X.test/a?b=1 <b>Now</b>  ok ") == "visit now ok"
    assert one(spark, tx.clean_text, "[Deleted]") == "[deleted]"


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aB <>/:.htps \t 　é")), max_size=40))
def test_clean_text_is_idempotent(spark, s):
    once = one(spark, tx.clean_text, s)
    assert one(spark, tx.clean_text, once) == once
    assert one(spark, tx.clean_text, s.upper()) == one(spark, tx.clean_text, s.lower())


def test_tokens_strip_edge_punctuation(spark):
    got = one(spark, tx.tokens, "(great!) job, 'really' ... ok")
    assert got == ["great", "job", "really", "ok"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab \t\n\x1c\x85\xa0 ​é.", max_size=20), min_size=40, max_size=40))
def test_words_and_whitespace_match_python(spark, texts):
    c = F.col("v")
    row = spark.createDataFrame([(t,) for t in texts], "v string").select("v", tx.collapse_ws(c).alias("one"), tx.has_words(c, 3).alias("three"))
    for r in row.collect():
        assert r.one == " ".join(r.v.split())
        assert r.three == (len(r.v.split()) >= 3)
    assert one(spark, lambda v: tx.has_words(v, 1), None) is False
    assert one(spark, lambda v: tx.has_words(v, 0), None) is True
