"""Rendered review pages -> one row per card or answer, via ``mapInPandas``.

Each page is parsed once in a Python worker (Arrow batches of whole pages); the
extractor returns raw field values (NULL when an element is absent) and the
number of cards on the page.  A page without cards still yields one row with a
NULL ``pos``, so page-level outcomes (empty pages, funnels) need no second
parse.  Defaults, filters, dedup and caps are applied afterwards in Spark.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from reviewlake.session import spread
from reviewlake.sources import html as H

# Card wrappers of the pros-and-cons pages, in the order they are tried: the
# first selector that matches anything on a page gives all of its cards.
PROS_CONS_CARDS = [
    "div[id*=empReview_]",
    "li[class*=empReview]",
    "div[data-test=review-details-container]",
    "div[class*=gdReview]",
    "div[class*=review-module]",
]
PROS_CONS_FIELDS = {
    "pros": "[data-test=review-text-PROS]",
    "cons": "[data-test=review-text-CONS]",
    "job_title": "[data-test=review-avatar-label]",
    "headline": "[data-test=review-details-title]",
    "rating": "[data-test=review-rating-label]",
    "date": "span[class*=reviewDate]",
}

STAR_CARD = 'div[data-testid="reviews[]"]'
STAR_FIELDS = {
    "title": "[data-testid=titleSpan]",
    "comment": "[data-testid=review-text]",
    "job_position": "h4",
    "date": "span.css-18clrlu",
    "location_primary": "div.css-1uyfi54 span.css-1ekqr9",
    "location_fallback": "div.css-s9rn75 div.css-1uyfi54 span",
}
STAR_RATING = "div[role=img][aria-label*=stars]"

ANSWER = "div.spacing_log_answer_content"
ANSWER_HEADER = ".spacing_log_answer_header"
ANSWER_NAME = "span.qu-bold"
ANSWER_POSITION = "span.qu-borderBottom"
ANSWER_DATE = "a.answer_timestamp"
IMAGE_WITH_ALT = "img[alt]"


_PANDAS_TYPES = {"int": "Int32", "bigint": "Int64", "boolean": "boolean", "double": "Float64"}


def typed_frame(rows: list[dict], types: dict[str, str]) -> pd.DataFrame:
    """Rows as a frame with nullable column types, so columns that are missing on
    every row of a batch still convert to the declared Arrow types."""
    cols = {}
    for name, kind in types.items():
        values = [r.get(name) for r in rows]
        cols[name] = pd.Series(values, dtype=_PANDAS_TYPES.get(kind, object))
    return pd.DataFrame(cols)


def _batches(batches: Iterator[pd.DataFrame], per_page, types, keep):
    out: list[dict] = []
    for pdf in batches:
        for rec in pdf.to_dict("records"):
            for row in per_page(int(rec["capture_seq"]), rec["html"]):
                row.update({k: rec[k] for k in keep})
                out.append(row)
            if len(out) >= 2048:
                yield typed_frame(out, types)
                out = []
    if out:
        yield typed_frame(out, types)


def _run(pages: DataFrame, per_page, columns, schema, keep) -> DataFrame:
    """Apply ``per_page`` to each page; ``keep`` columns are passed through."""
    keep = [k for k in keep if k != "capture_seq"]
    dtypes = dict(pages.dtypes)
    full_schema = schema + "".join(f", {k} {dtypes[k]}" for k in keep)
    types = {f.strip().split(" ")[0]: f.strip().split(" ")[1] for f in full_schema.split(",")}
    return spread(pages.select("capture_seq", "html", *keep), "capture_seq").mapInPandas(
        lambda it: _batches(it, per_page, types, keep), full_schema
    )


# ---------------------------------------------------------------- pros and cons

_PC_CARD_SELECTORS = [H.Selector(s) for s in PROS_CONS_CARDS]
_PC_FIELD_SELECTORS = {k: H.Selector(s) for k, s in PROS_CONS_FIELDS.items()}
PROS_CONS_COLUMNS = ["capture_seq", "n_cards", "card_form", "pos", *PROS_CONS_FIELDS]
PROS_CONS_SCHEMA = (
    "capture_seq bigint, n_cards int, card_form int, pos int, "
    + ", ".join(f"{k} string" for k in PROS_CONS_FIELDS)
)


def pros_cons_page(capture_seq: int, html: str | None) -> list[dict]:
    doc = H.Document(html or "")
    for form, sel in enumerate(_PC_CARD_SELECTORS):
        cards = doc.select(sel)
        if cards:
            break
    else:
        return [{"capture_seq": capture_seq, "n_cards": 0}]
    rows = []
    for pos, card in enumerate(cards):
        row = {"capture_seq": capture_seq, "n_cards": len(cards), "card_form": form, "pos": pos}
        for name, sel in _PC_FIELD_SELECTORS.items():
            el = doc.select_first(sel, card)
            row[name] = None if el is None else H.text(el)
        rows.append(row)
    return rows


def pros_cons_cards(pages: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Cards of pros-and-cons pages: ``capture_seq, n_cards, card_form, pos`` and raw fields."""
    return _run(pages, pros_cons_page, PROS_CONS_COLUMNS, PROS_CONS_SCHEMA, list(keep))


# ---------------------------------------------------------------- star reviews

_STAR_CARD = H.Selector(STAR_CARD)
_STAR_FIELD_SELECTORS = {k: H.Selector(s) for k, s in STAR_FIELDS.items()}
_STAR_RATING = H.Selector(STAR_RATING)
STAR_COLUMNS = ["capture_seq", "n_cards", "pos", *STAR_FIELDS, "rating_label"]
STAR_SCHEMA = (
    "capture_seq bigint, n_cards int, pos int, "
    + ", ".join(f"{k} string" for k in [*STAR_FIELDS, "rating_label"])
)


def star_page(capture_seq: int, html: str | None) -> list[dict]:
    doc = H.Document(html or "")
    cards = doc.select(_STAR_CARD)
    if not cards:
        return [{"capture_seq": capture_seq, "n_cards": 0}]
    rows = []
    for pos, card in enumerate(cards):
        row = {"capture_seq": capture_seq, "n_cards": len(cards), "pos": pos}
        for name, sel in _STAR_FIELD_SELECTORS.items():
            el = doc.select_first(sel, card)
            row[name] = None if el is None else H.text(el)
        img = doc.select_first(_STAR_RATING, card)
        row["rating_label"] = None if img is None else img.attrs.get("aria-label")
        rows.append(row)
    return rows


def star_cards(pages: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Cards of star-review pages: ``capture_seq, n_cards, pos`` and raw fields."""
    return _run(pages, star_page, STAR_COLUMNS, STAR_SCHEMA, list(keep))


# ---------------------------------------------------------------- answers

_ANSWER = H.Selector(ANSWER)
_HEADER = H.Selector(ANSWER_HEADER)
_NAME = H.Selector(ANSWER_NAME)
_POSITION = H.Selector(ANSWER_POSITION)
_DATE = H.Selector(ANSWER_DATE)
_IMAGE = H.Selector(IMAGE_WITH_ALT)
_P = H.Selector("p")
ANSWER_COLUMNS = [
    "capture_seq", "n_answers", "pos", "has_header", "name", "position", "raw_date",
    "ad_context", "image_alt", "text",
]
ANSWER_SCHEMA = (
    "capture_seq bigint, n_answers int, pos int, has_header boolean, name string, "
    "position string, raw_date string, ad_context string, image_alt string, text string"
)


def _nearest(indexes: list[int], elements: list, at: int):
    i = bisect.bisect_left(indexes, at)
    return elements[indexes[i - 1]] if i > 0 else None


def answer_page(capture_seq: int, html: str | None) -> list[dict]:
    doc = H.Document(html or "")
    answers = doc.select(_ANSWER)
    if not answers:
        return [{"capture_seq": capture_seq, "n_answers": 0}]
    headers = [e.index for e in doc.elements if _HEADER.matches(e)]
    images = [e.index for e in doc.elements if _IMAGE.matches(e)]
    rows = []
    for pos, el in enumerate(answers):
        header = _nearest(headers, doc.elements, el.index)
        image = _nearest(images, doc.elements, el.index)
        row = {
            "capture_seq": capture_seq,
            "n_answers": len(answers),
            "pos": pos,
            "has_header": header is not None,
            "image_alt": None if image is None else image.attrs.get("alt"),
        }
        if header is not None:
            for name, sel in (("name", _NAME), ("position", _POSITION), ("raw_date", _DATE)):
                found = doc.select_first(sel, header)
                row[name] = None if found is None else H.stripped_text(found)
        third = el.parent.parent.parent if el.parent and el.parent.parent else None
        row["ad_context"] = None if third is None else H.raw_text(third)
        paragraphs = doc.select(_P, el)
        if paragraphs:
            row["text"] = " ".join(H.stripped_text(p) for p in paragraphs)
        else:
            row["text"] = H.stripped_text(el)
        rows.append(row)
    return rows


def answer_nodes(pages: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Answers of question pages, each with its nearest preceding header fields,
    nearest preceding image alt text and third-ancestor text."""
    return _run(pages, answer_page, ANSWER_COLUMNS, ANSWER_SCHEMA, list(keep))
