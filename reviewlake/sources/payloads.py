"""Declared schemas for the fixed-depth JSON payloads (video search and comment pages).

Only the fields the jobs read are declared, so ``from_json`` skips the rest.
:func:`parses` tells a truncated response from a valid one without items.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMENT_SNIPPET = T.StructType(
    [
        T.StructField("textDisplay", T.StringType()),
        T.StructField("authorDisplayName", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("likeCount", T.StringType()),
    ]
)


def _comment_page(snippet: T.StructType) -> T.StructType:
    """A page of comments of which only the fields in ``snippet`` are read."""
    comment = T.StructType([T.StructField("topLevelComment", T.StructType([T.StructField("snippet", snippet)]))])
    return T.StructType([T.StructField("items", T.ArrayType(T.StructType([T.StructField("snippet", comment)])))])


COMMENT_PAGE = _comment_page(COMMENT_SNIPPET)
#: Just the texts, for counting comments.
COMMENT_TEXTS = _comment_page(T.StructType(COMMENT_SNIPPET.fields[:1]))

SEARCH_PAGE = T.StructType(
    [
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "id",
                            T.StructType(
                                [
                                    T.StructField("kind", T.StringType()),
                                    T.StructField("videoId", T.StringType()),
                                ]
                            ),
                        ),
                        T.StructField(
                            "snippet",
                            T.StructType(
                                [
                                    T.StructField("title", T.StringType()),
                                    T.StructField("channelTitle", T.StringType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

def parse(payload: Column, schema: T.StructType) -> Column:
    return F.from_json(payload, schema)


def parses(payload: Column) -> Column:
    """True when the payload is one valid JSON value, of whatever form, and nothing else.

    As the only element of a list it must be followed by the list's end, so text after it shows.
    Read as an object without fields nothing is copied; only values of other forms, and those that
    are no JSON, are read once more as text.
    """
    listed = F.concat(F.lit("["), payload, F.lit("]"))

    def one(form: T.DataType) -> Column:
        return F.size(F.from_json(listed, T.ArrayType(form), {"allowSingleQuotes": "false"})) == 1

    return F.when(one(T.StructType()), True).otherwise(F.coalesce(one(T.StringType()), F.lit(False)))
