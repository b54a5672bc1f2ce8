"""Card and answer extraction on hand-written pages (all names and texts made up)."""

from pyspark.sql import functions as F

from reviewlake.plans import answers, pros_cons, star_reviews
from reviewlake.sources import pages

PAGE_SCHEMA_PC = "capture_seq bigint, company string, page_no int, url string, status int, captured_at timestamp, html string"
PAGE_SCHEMA_STAR = "capture_seq bigint, company string, url string, page_no int, status int, captured_at timestamp, html string"
PAGE_SCHEMA_ANSWER = "capture_seq bigint, company string, url string, status int, captured_at timestamp, html string"


def card(pros, cons, extra=""):
    return (
        f'<span class="reviewDate_x">Dec 3, 2024</span>{extra}'
        f'<span data-test="review-text-PROS">{pros}</span><span data-test="review-text-CONS">{cons}</span>'
    )


def test_first_matching_wrapper_form_wins():
    html = (
        '<ul><li class="empReview a">' + card("p1", "c1") + "</li></ul>"
        '<div class="gdReview">' + card("p2", "c2") + "</div>"
    )
    rows = pages.pros_cons_page(1, html)
    assert [(r["card_form"], r["pros"]) for r in rows] == [(1, "p1")]


def test_nested_matches_are_both_cards_and_text_rules():
    html = (
        '<div class="review-module">' + card("outer &amp; <br>more", "c")
        + '<div class="review-module x">' + card("inner", "c2") + "</div></div>"
        "<script>var s = '</p>';</script>"
    )
    rows = pages.pros_cons_page(7, html)
    assert [r["pos"] for r in rows] == [0, 1]
    assert rows[0]["pros"] == "outer & more"
    assert rows[1]["pros"] == "inner"
    assert rows[0]["job_title"] is None


def test_empty_and_unparsable_pages_have_no_cards():
    assert pages.pros_cons_page(1, "")[0]["n_cards"] == 0
    assert pages.star_page(1, "<html><p>unclosed <b>bold")[0]["n_cards"] == 0


def test_pros_cons_reviews_earliest_capture_with_cards(spark):
    words = " ".join(["w"] * 15)
    good = '<div id="empReview_1">' + card(words, "") + "</div>"
    rows = [
        (1, "Acme", 1, "u", 200, None, "<p>Verify you are human</p>" + good),
        (2, "Acme", 1, "u", 200, None, "<p>nothing</p>"),
        (3, "Acme", 1, "u", 200, None, good),
        (4, "Acme", 1, "u", 200, None, good.replace("w w", "v w")),
        (5, "Acme", 2, "u", None, None, None),
    ]
    df = spark.createDataFrame(rows, PAGE_SCHEMA_PC)
    got = pros_cons.extract_reviews(df).collect()
    assert [(r.capture_seq, r.pos, r.headline, r.full_text.startswith("N/A. Pros: w")) for r in got] == [
        (3, 0, "N/A", True)
    ]


def test_word_threshold_boundary(spark):
    def page(seq, n_pros, n_cons):
        return (seq, "Acme", seq, "u", 200, None,
                '<div id="empReview_1">' + card(" ".join(["p"] * n_pros), " ".join(["c"] * n_cons)) + "</div>")

    df = spark.createDataFrame([page(1, 7, 7), page(2, 15, 0)], PAGE_SCHEMA_PC)
    assert [r.page_no for r in pros_cons.extract_reviews(df).collect()] == [2]


def star_card(body, label=None, loc2=None):
    img = f'<div role="img" aria-label="{label}"></div>' if label else ""
    loc = f'<div class="css-s9rn75"><div class="css-1uyfi54"><span>{loc2}</span></div></div>' if loc2 else ""
    text = f'<div data-testid="review-text"><span>{body}</span></div>' if body is not None else ""
    return f'<div data-testid="reviews[]">{img}<h4>Picker</h4>{loc}{text}</div>'


def test_star_reviews_filters_dedup_and_rating(spark):
    long_a, long_b = "a" * 100, "😀" * 100
    html1 = star_card(long_a, "4.0 out of 5 stars") + star_card("a" * 99) + star_card(None) + star_card(long_b, "3,5 stars", "Town, ST")
    html2 = star_card(long_a, "5 stars")
    df = spark.createDataFrame(
        [(10, "Acme", "u", 1, 200, None, html1), (20, "Acme", "u", 2, 200, None, html2)], PAGE_SCHEMA_STAR
    )
    got = sorted(star_reviews.extract_reviews(df).collect(), key=lambda r: (r.capture_seq, r.pos))
    assert [(r.capture_seq, r.pos, r.star_rating, r.location, r.title) for r in got] == [
        (10, 0, 4.0, "N/A", "N/A"),
        (10, 3, 3.0, "Town, ST", "N/A"),
    ]
    capped = star_reviews.extract_reviews(df, cap=1).collect()
    assert [(r.capture_seq, r.pos) for r in capped] == [(10, 0)]


def answer(body, header=None, img_alt=None, ad=None):
    head = f'<div class="spacing_log_answer_header">{header}</div>' if header is not None else ""
    img = f'<img alt="{img_alt}">' if img_alt is not None else ""
    ad_line = f"<div>{ad}</div>" if ad else ""
    return (
        f'<div class="item"><div class="a"><div class="b">{head}{img}{ad_line}'
        f'<div class="q-box spacing_log_answer_content">{body}</div></div></div></div>'
    )


def test_answers_header_inheritance_filters_and_text(spark):
    header_a = '<span class="qu-bold">Ann</span><span class="qu-borderBottom">Lead</span><a class="answer_timestamp">Answered Jan 5, 2020</a>'
    html = (
        answer("<p>a <b>b</b></p>x<p>c</p>", header_a)
        + answer("second (more)")
        + answer("third", '<span class="other">?</span>')
        + answer("Promoted to lead here")
        + answer("bot text", None, "Profile photo for Assistant")
        + answer("after bot, no image of its own")
        + answer("second (more)", None, "Profile photo for Person")
    )
    df = spark.createDataFrame([(1, "Acme", "u", 200, None, html)], PAGE_SCHEMA_ANSWER)
    got = answers.extract_answers(df).orderBy("pos").collect()
    assert [(r.pos, r.Name, r.Position, r.Date, r.Comment_Text) for r in got] == [
        (0, "Ann", "Lead", "5, 2020", "ab c"),
        (1, "Ann", "Lead", "5, 2020", "second"),
        (2, "Anonymous", "Null", "", "third"),
    ]
    assert got[0].raw_date == "Answered Jan 5, 2020"
