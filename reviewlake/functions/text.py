"""``Column -> Column`` text helpers.

All of them are built from native Spark expressions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points that Python's ``str.split()`` treats as whitespace, as a
# Java regex character class body (tab to carriage return, the four separators
# 0x1c-0x1f, space, NEL, no-break space, ogham space, the en quad .. hair space
# range, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space).
WHITESPACE_CLASS = (
    r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}"
    r"\x{205f}\x{3000}"
)
# Printable ASCII is told apart first: one comparison settles most characters.
WS = f"[[^!-~]&&[{WHITESPACE_CLASS}]]"
NOT_WS = f"[!-~[^{WHITESPACE_CLASS}]]"
WORD = f"{NOT_WS}+"

# Characters stripped from both ends of a token before lexicon lookups.
TOKEN_EDGE_PUNCTUATION = ".,!?;:\"'()[]{}"
_EDGES = "".join("\\" + ch for ch in TOKEN_EDGE_PUNCTUATION)
_INNER = f"[a-z0-9[^{WHITESPACE_CLASS}{_EDGES}]]"

# Stop words removed from review tokens before vectorising.
STOP_WORDS = (
    "a an the and or but of to in on at for with by from is was are were be been it "
    "this that i you we they my our their as if"
).split()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(c) -> Column:
    """Whitespace-separated words, as Python's ``str.split()`` returns them."""
    return F.regexp_extract_all(_col(c), F.lit(f"({WORD})"), 1)


def word_count(c) -> Column:
    """``len(text.split())``; 0 for NULL."""
    return F.coalesce(F.regexp_count(_col(c), F.lit(WORD)), F.lit(0))


def has_words(c, n: int) -> Column:
    """``len(text.split()) >= n``, read no further than the ``n``-th word."""
    if n <= 0:
        return F.lit(True)
    return F.coalesce(_col(c).rlike(f"^{WS}*+(?:{WORD}+{WS}++){{{n - 1}}}{NOT_WS}"), F.lit(False))


def strip_ws(c) -> Column:
    """Strip Python-whitespace from both ends."""
    return F.regexp_replace(_col(c), F.lit(f"^{WS}+|{WS}+$"), F.lit(""))


def collapse_ws(c) -> Column:
    """Collapse whitespace runs to one space and strip both ends."""
    # Most words are one plain space apart; only other runs are replaced.  A run is known by its
    # first character, so most characters cost one comparison.
    other = rf"[[^\x20-~]&&[{WHITESPACE_CLASS}]]"
    return F.trim(F.regexp_replace(_col(c), F.lit(rf"(?:\x20(?={WS})|{other}){WS}*+"), F.lit(" ")))


def first_number(c) -> Column:
    """First run of ASCII digits with an optional '.' and digits, as a double.

    ``'4.0 out of 5 stars'`` gives 4.0, ``'3,5 stars'`` 3.0, ``'N/A'`` NULL.
    """
    digits = F.regexp_extract(_col(c), r"([0-9]+\.?[0-9]*)", 1)
    return F.when(digits != "", digits).try_cast("double")


def compose_review(headline, pros, cons) -> Column:
    """``{headline}. Pros: {pros}. Cons: {cons}``."""
    return F.concat(_col(headline), F.lit(". Pros: "), _col(pros), F.lit(". Cons: "), _col(cons))


def from_first_digit(c) -> Column:
    """From the first ASCII digit to the end of that line; unchanged without a digit.

    ``'Answered Jan 5, 2020'`` gives ``'5, 2020'``; ``'Updated Mon'`` stays as is.
    """
    c = _col(c)
    return F.when(c.rlike("[0-9]"), F.regexp_extract(c, r"([0-9][^\n]*)", 1)).otherwise(c)


def strip_marker(c, marker: str = "(more)") -> Column:
    """Remove every ``marker`` and strip whitespace from both ends."""
    return strip_ws(F.replace(_col(c), F.lit(marker), F.lit("")))


def format_epoch(c) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in the session zone (UTC in jobs)."""
    return F.date_format(F.timestamp_seconds(_col(c)), "yyyy-MM-dd HH:mm:ss")


def absolute_url(prefix: str, c) -> Column:
    return F.concat(F.lit(prefix), _col(c))


def json_endpoint(c) -> Column:
    """The thread's JSON address: unchanged if it ends in ``.json``, otherwise
    trailing slashes removed and ``.json`` appended."""
    c = _col(c)
    return F.when(c.endswith(".json"), c).otherwise(
        F.concat(F.regexp_replace(c, "/+$", ""), F.lit(".json"))
    )


def summary_line(score, num_comments, title) -> Column:
    """``12,345 pts | 7 comments | <first 50 title characters>...``."""
    return F.concat(
        F.format_number(_col(score), 0),
        F.lit(" pts | "),
        _col(num_comments).cast("string"),
        F.lit(" comments | "),
        F.substring(_col(title), 1, 50),
        F.lit("..."),
    )


_START = r"(?s)^(.*?start=)([0-9]+)(.*)$"


def next_offset_url(c, step: int = 20) -> Column:
    """Next page address of an offset-paged list.

    ``start=<n>`` becomes ``start=<n+step>``; ``start=`` without digits gives
    NULL; an address without ``start=`` gets ``start=<step>`` after ``&`` or ``?``.
    """
    c = _col(c)
    shifted = F.concat(
        F.regexp_extract(c, _START, 1),
        (F.regexp_extract(c, _START, 2).cast("decimal(38,0)") + F.lit(step)).cast("string"),
        F.regexp_extract(c, _START, 3),
    )
    return (
        F.when(c.rlike("start=[0-9]"), shifted)
        .when(c.contains("start="), F.lit(None).cast("string"))
        .when(c.contains("?"), F.concat(c, F.lit(f"&start={step}")))
        .otherwise(F.concat(c, F.lit(f"?start={step}")))
    )


def offset_url(template, offset) -> Column:
    """``template`` with its ``start=`` digits set to ``offset``, or ``start=<offset>``
    appended after ``&`` or ``?`` when it has no ``start=<digits>``."""
    t = _col(template)
    off = _col(offset).cast("string")
    replaced = F.concat(
        F.regexp_extract(t, _START, 1), off, F.regexp_extract(t, _START, 3)
    )
    return (
        F.when(t.rlike("start=[0-9]"), replaced)
        .when(t.contains("?"), F.concat(t, F.lit("&start="), off))
        .otherwise(F.concat(t, F.lit("?start="), off))
    )


def page_url(template, page_no) -> Column:
    """``template`` with its last ``_P<digits>`` set to ``_P<page_no>``."""
    t = _col(template)
    pattern = r"(?s)^(.*)_P[0-9]+(.*)$"
    return F.when(
        t.rlike(r"_P[0-9]"),
        F.concat(
            F.regexp_extract(t, pattern, 1),
            F.lit("_P"),
            _col(page_no).cast("string"),
            F.regexp_extract(t, pattern, 2),
        ),
    ).otherwise(t)


def clean_text(c) -> Column:
    """Normalised review text: lower-cased, URLs and ``<...>`` markup removed,
    whitespace runs collapsed to one space, ends trimmed."""
    t = F.lower(_col(c))
    # Markup first: without it an address may come together, which must go too.
    t = F.regexp_replace(t, F.lit("<[^>]*>"), F.lit(""))
    t = F.regexp_replace(t, F.lit(f"https?://{NOT_WS}*"), F.lit(""))
    return collapse_ws(t)


def tokens(c) -> Column:
    """Words with edge punctuation stripped, empty ones dropped, in text order."""
    return F.regexp_extract_all(_col(c), F.lit(f"({_INNER}(?:{NOT_WS}*{_INNER})?)"), 1)


def token_list(text: str) -> list[str]:
    """:func:`tokens` of one text, for Python functions that go on with them."""
    return [t for word in text.split() if (t := word.strip(TOKEN_EDGE_PUNCTUATION))]


def iso_instant(c) -> Column:
    """ISO-8601 UTC instant with or without fractional seconds; NULL if unparsable.

    Digits beyond microseconds are cut."""
    c = F.regexp_replace(_col(c), F.lit(r"(\.\d{6})\d+"), F.lit("$1"))
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
    )
