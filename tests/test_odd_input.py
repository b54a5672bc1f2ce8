"""Odd but valid input that must not be lost; all texts are made up."""

import json

import pytest
from pyspark.sql import functions as F

from reviewlake.functions import text as tx
from reviewlake.plans.pros_cons import resume_from_written
from reviewlake.sources import payloads
from reviewlake.sources.html import Document
from reviewlake.sources.threads import walk_thread


def value(spark, column):
    return spark.range(1).select(column.alias("x")).first().x


def test_markup_inside_an_address(spark):
    assert value(spark, tx.clean_text(F.lit("see ht<b>tp://x.y now"))) == "see now"


def test_more_than_six_decimals(spark):
    seven = value(spark, tx.iso_instant(F.lit("2024-05-06T07:08:09.1234567Z")))
    assert seven is not None and seven == value(spark, tx.iso_instant(F.lit("2024-05-06T07:08:09.123456Z")))


def test_half_a_surrogate_pair_in_a_title():
    post = {"kind": "t3", "data": {"id": "a", "title": "x \ud83d y", "selftext": "\U0001f600"}}
    rows = walk_thread(1, json.dumps([{"data": {"children": [post]}}, {"data": {"children": []}}]))
    assert any("x � y" in r for r in rows)
    for r in rows:
        "".join(v for v in r if isinstance(v, str)).encode()


def test_bare_less_than_stays_in_its_text_node():
    root = Document("<p>salary < 50k<!-- note --> more</p>").elements[-1]
    assert root.children == ["salary < 50k", " more"]


@pytest.mark.parametrize("likes", ["5", "5.0", '"5"', "null"])
def test_number_types_of_likes(spark, likes):
    page = '{"items": [{"snippet": {"topLevelComment": {"snippet": {"likeCount": %s}}}}]}' % likes
    df = spark.createDataFrame([(page,)], "payload string")
    assert df.select(payloads.parses(F.col("payload"))).first()[0]


@pytest.mark.parametrize(
    "payload, valid",
    [("[]", True), ('{"items": 3}', True), ('{"items": []} rest', False), ('{"items": [', False), ("{} {}", False), ("{'a': 1}", False), ("", False), (None, False)],
)
def test_valid_json_is_one_value_of_any_form(spark, payload, valid):
    assert spark.createDataFrame([(payload,)], "payload string").select(payloads.parses(F.col("payload"))).first()[0] == valid


def test_not_a_number_is_valid(spark):
    assert spark.createDataFrame([('{"likes": NaN}',)], "payload string").select(payloads.parses(F.col("payload"))).first()[0]


def test_replies_5000_levels_deep():
    node, end = '{"kind": "t1", "data": {"id": "c%d", "replies": {"data": {"children": [', "]}}}}"
    comments = "".join(node % i for i in range(5000)) + end * 5000
    rows = walk_thread(1, '[{"data": {"children": [{"data": {"title": "t"}}]}}, {"data": {"children": [%s]}}]' % comments)
    assert len(rows) == 5001 and rows[-1][2] == 5000
    cut = walk_thread(1, '[{"data": {"children": [{"data": {"title": "t"}}]}}, {"data": {"children": [%s]}}' % comments)
    assert [r[3] for r in cut] == ["parse"]


def test_resuming_inside_a_page(spark):
    pages = [("a", page, pos) for page in (1, 2) for pos in range(5)] + [("b", 1, 0)]
    reviews = spark.createDataFrame(pages, "company string, page_no int, pos int")
    written = reviews.where("company = 'a' AND page_no = 1 AND pos < 3")
    left = resume_from_written(reviews, written, target=6).collect()
    assert sorted(map(tuple, left)) == [("a", 1, 3), ("a", 1, 4), ("a", 2, 0), ("b", 1, 0)]
