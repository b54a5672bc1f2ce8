"""Quality by importance resampling.

Two generative models over hashed words and word pairs are counted, one of texts known to be
good and one of all labelled texts, which stand for the raw text.  A document's weight is the
ratio of its probabilities under them.  Words that no labelled text has say nothing about quality
and have ratio 1, so that long texts, which hold many of them, are judged like short ones.

A few insults hardly change the ratio of a long text that is well written otherwise.  Toxic texts
are therefore a target of their own: words found in more of them than chance allows speak for
toxicity, and a document with enough such words weighs as little as they say, however good it
looks.

Documents are drawn without replacement in proportion to their weights: Gumbel noise is added to
each log weight, and the largest sums win.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm.sums import summed
from reviewlake.llm.words import WORDS_AND_MARKS, Words, mix, words_of
from reviewlake.session import cut_lineage

#: Hash buckets of each model.
BUCKETS = 1 << 17
_REPEAT = np.uint64(7)
#: Hash buckets of the words that may tell toxic texts; the first one counts the texts.
TELLS = 1 << 20
#: A word tells toxic texts if its log likelihood ratio against chance reaches this (1000 to 1).
LEAST_PROOF = np.log(1000)
#: A document is toxic if its telling words make that 20 times as likely as not.
LEAST_ODDS = np.log(20)


class Ratios(NamedTuple):
    """Log ratio of each bucket for quality; telling buckets (ascending) with their log ratios for
    toxicity, and the log odds of toxicity without any of them."""

    quality: np.ndarray
    tells: np.ndarray
    toxicity: np.ndarray
    odds: float


NO_RATIOS = Ratios(np.zeros(BUCKETS), np.zeros(0, np.int64), np.zeros(0), -np.inf)


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and pairs of a batch, and the text that each belongs to.

    A word that is one of the two before it counts as one and the same pair, whatever the
    word: texts that repeat themselves are then alike.
    """
    h, text = words.hashes, words.text_of_word()
    pairs = np.where(h[1:] == h[:-1], _REPEAT, mix(h[:-1] * np.uint64(3) + h[1:]))
    pairs[1:][h[2:] == h[:-2]] = _REPEAT
    inside = text[1:] == text[:-1]
    buckets = np.concatenate([h, pairs[inside]]) % np.uint64(BUCKETS)
    return buckets.astype(np.int32), np.concatenate([text, text[1:][inside]])


def _tell_buckets(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(TELLS - 1)).astype(np.int64) + 1


def _telling(toxic: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Buckets that more toxic texts have than chance allows, their log ratios, and the log odds
    of toxicity; from the numbers of toxic texts and of all texts with each bucket."""
    if not 0 < toxic[0] < texts[0]:
        return NO_RATIOS[1:]
    share = toxic[0] / texts[0]
    odds = float(np.log(share / (1 - share)))
    at = np.flatnonzero(toxic[1:]) + 1
    found, clean = toxic[at], texts[at] - toxic[at]
    expected = texts[at] * share
    proof = found * np.log(found / expected) + clean * np.log(np.maximum(clean, 1) / (texts[at] - expected))
    tells = (found > expected) & (proof >= LEAST_PROOF)
    return at[tells], (np.log((found + 0.5) / (clean + 0.5)) - odds)[tells], odds


def log_ratios(docs: DataFrame, id_col: str, text_col: str, labels: DataFrame) -> Ratios:
    """Log ratio of each bucket's probability in good texts to that in all labelled texts, and
    the words that tell toxic texts.

    The count in good texts is compared with the one that the bucket's share of all labelled
    texts makes one expect; both are smoothed by one, so few occurrences move the ratio little.
    ``labels`` (``id``, ``good``, ``toxic``) has one row per id and a bounded number of rows; it
    is broadcast.
    """
    marked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(labels.toDF("label_id", "good", "toxic")), F.col("id") == F.col("label_id")
    )
    size = 2 * (BUCKETS + TELLS)

    def tally(batches):
        out = np.zeros(size, np.int64)
        labelled, good, toxic, texts = np.split(out, [BUCKETS, 2 * BUCKETS, 2 * BUCKETS + TELLS])
        for batch in batches:
            words = words_of(batch.column(0), WORDS_AND_MARKS)
            is_good, is_toxic = (batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 2))
            bucket, text = _features(words)
            labelled += np.bincount(bucket, minlength=BUCKETS)
            good += np.bincount(bucket[is_good[text]], minlength=BUCKETS)
            text, bucket = np.divmod(np.unique(words.text_of_word() * TELLS + _tell_buckets(words)), TELLS)
            np.add.at(texts, bucket, 1)
            np.add.at(toxic, bucket[is_toxic[text]], 1)
            texts[0] += len(batch)
            toxic[0] += is_toxic.sum()
        return out

    counts = summed(marked.select("text", "good", "toxic"), tally, size)
    labelled, good, toxic, texts = np.split(counts, [BUCKETS, 2 * BUCKETS, 2 * BUCKETS + TELLS])
    expected = labelled * (good.sum() / max(1, labelled.sum()))
    return Ratios(np.log((good + 1) / (expected + 1)), *_telling(toxic, texts))


def _log_weights(texts: pa.Array, ratios: Ratios) -> np.ndarray:
    words = words_of(texts, WORDS_AND_MARKS)
    bucket, text = _features(words)
    weight = np.bincount(text, weights=ratios.quality[bucket], minlength=len(texts))
    if len(ratios.tells):
        bucket = _tell_buckets(words)
        place = np.minimum(np.searchsorted(ratios.tells, bucket), len(ratios.tells) - 1)
        hits = ratios.tells[place] == bucket
        # A word counts once in a text, so that long texts don't gather proof by repeating it.
        text, place = np.divmod(np.unique(words.text_of_word()[hits] * TELLS + place[hits]), TELLS)
        odds = ratios.odds + np.bincount(text, weights=ratios.toxicity[place], minlength=len(texts))
        weight = np.where(odds >= LEAST_ODDS, np.minimum(weight, 0) - odds, weight)
    return weight


def with_log_weight(docs: DataFrame, text_col: str, ratios: Ratios, name: str) -> DataFrame:
    """``docs`` with the log importance weight of its texts in column ``name``; 0 without words."""
    sent = docs.sparkSession.sparkContext.broadcast(ratios)
    at = docs.columns.index(text_col)

    def score(batches):
        for batch in batches:
            weight = _log_weights(batch.column(at), sent.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(weight)], [*batch.schema.names, name])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def gumbel_key(weight, row_id, seed: int = 0):
    """The log weight plus Gumbel noise, which depends on the id and the seed alone."""
    u = (F.pmod(F.xxhash64(F.lit(seed), row_id), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return weight - F.log(-F.log(u))


def kth_largest(values: DataFrame, k: int) -> float | None:
    """The k-th largest of the one column of ``values``; None if ``k`` is 0 or there are fewer.

    Counts by range find the range that holds it, then the ranges in that one, and so on.
    """
    v = values.toDF("v").where("v IS NOT NULL AND NOT isnan(v)")
    low, high, n = v.agg(F.min("v"), F.max("v"), F.count("*")).first()
    if not 0 < k <= n:
        return None
    while low < high:
        width = (high - low) / 1024
        if low + width == low:
            return low
        part = F.least(F.floor((F.col("v") - low) / width), F.lit(1023)).cast("int")
        ranges = v.where(F.col("v").between(low, high)).groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        for r in sorted(ranges.collect(), key=lambda r: -r.part):
            if k <= r.n:
                low, high = r.low, r.high
                break
            k -= r.n
    return low


def resample(docs: DataFrame, id_col: str, text_col: str, labels: DataFrame, most_labels: int = 20_000, seed: int = 0):
    """Weigh ``docs`` and find how large a document's key must be to be drawn.

    ``labels`` has the columns ``id``, ``good`` and, if known, ``toxic`` (booleans).  The models
    are fitted to at most ``most_labels`` labelled ids, those with the smallest hashes; an id with
    both labels is not good, or toxic.  As many documents are
    drawn as the share of good labels makes one expect.  Returns the rows ``id``,
    ``log_weight``, ``key``, the least key that is drawn, and the ratios for ``with_log_weight``.
    Rows with the same id and text have the same key, and with the last key all rows that have
    it are drawn.  Null texts count as empty, with weight 0.  Without good labels nothing is
    known to be good and all documents stay; the least key is then None.
    """
    known = labels.where("id IS NOT NULL AND good IS NOT NULL")
    toxic = F.coalesce(F.max("toxic"), F.lit(False)) if "toxic" in labels.columns else F.lit(False)
    share = known.agg(F.avg(F.col("good").cast("double"))).first()[0]
    fitted = known.groupBy("id").agg(F.min("good").alias("good"), toxic.alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(most_labels)
    ratios = log_ratios(docs, id_col, text_col, fitted) if share else NO_RATIOS
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    weighed = with_log_weight(narrow, "text", ratios, "log_weight").select("id", "log_weight")
    keys = cut_lineage(weighed.withColumn("key", gumbel_key(F.col("log_weight"), F.col("id"), seed)))
    least = kth_largest(keys.select("key"), round(share * keys.count())) if share else None
    return keys, least, ratios
