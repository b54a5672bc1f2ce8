"""The word pair model against plain counts, on made-up texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlake.llm import ngram_model


def made_up(n, seed=1):
    rnd = random.Random(seed)
    follow = {w: rnd.sample(range(60), 3) for w in range(60)}
    docs = []
    for i in range(n):
        w, words = rnd.randrange(60), []
        for _ in range(rnd.randint(0, 60)):
            words.append(f"W{w}" if rnd.random() < 0.5 else f"w{w}")
            w = rnd.choice(follow[w]) if rnd.random() < 0.8 else rnd.randrange(60)
            if rnd.random() < 0.02:
                words.append(f"rare{rnd.randrange(400)}")
        docs.append((i, " ".join(words)))
    return docs + [(n, None), (n + 1, ""), (n + 2, " \t"), (3, docs[3][1]), (3, docs[3][1]), (None, docs[4][1])]


@pytest.mark.parametrize("listed", [20, 10_000])
def test_counts_and_scores(spark, monkeypatch, listed):
    monkeypatch.setattr(ngram_model, "TOKENS_TOGETHER", 3000)
    monkeypatch.setattr(ngram_model, "TOKENS_PACKED", 400)
    docs = made_up(500)
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id int, text string, score string").repartition(4)
    scored, words = ngram_model.score_texts(df, "doc_id", "text", F.col("doc_id") % 5 == 1, listed)
    got = scored.collect()
    tokens = [(t or "").lower().split() + [None] for _, t in docs]
    learned = Counter(w for (i, _), t in zip(docs, tokens) if i is None or i % 5 != 1 for w in t)
    assert (words.tokens, words.distinct) == (sum(learned.values()), len(learned))
    want = [(i, i is not None and i % 5 == 1, len(t), sum(w in learned for w in t), round(sum(math.log10(learned[w] + 0.5) for w in t), 6)) for (i, _), t in zip(docs, tokens)]
    assert sorted(((r.id, r.held_out, r.n_tokens, r.n_known, round(r.log_counts, 6)) for r in got), key=repr) == sorted(want, key=repr)
    out = [r for r in got if r.held_out]
    flat = sum(r.log_counts - r.n_tokens * math.log10(words.tokens + 0.5 * (words.distinct + 1)) for r in out)
    assert sum(r.score for r in out) > flat + 0.1 * sum(r.n_tokens for r in out) * (listed > 60)
    assert all(r.score < 0 for r in got)


@pytest.mark.parametrize("listed", [5, 20, 10_000])
def test_scores_match_exact_counts_of_all_words(spark, monkeypatch, listed):
    monkeypatch.setattr(ngram_model, "TOKENS_TOGETHER", 3000)
    docs = made_up(300)
    df = spark.createDataFrame([(k, t, i is not None and i % 5 == 1) for k, (i, t) in enumerate(docs)], "k int, text string, held_out boolean").repartition(3)
    words = ngram_model.vocabulary(df.select("text", "held_out"), listed)
    assert len(words.counts) <= listed
    weights = ngram_model.learned_weights(ngram_model.met_pairs(df, "k", "text", F.col("held_out"), words, 3), words)
    assert weights.sum(1) == pytest.approx(1)
    texts = [["start", *(t or "").lower().split(), None] for _, t in docs]
    learned = [t for (i, _), t in zip(docs, texts) if i is None or i % 5 != 1]
    count = Counter(w for t in learned for w in t[1:])
    context = Counter(w for t in learned for w in t[:-1])
    pairs = Counter(p for t in learned for p in zip(t, t[1:]))

    def chance(v, w):
        a, b, c = weights[min(ngram_model.BUCKETS - 1, int(math.log2(max(1, context[v])) / 2))]
        a = a if context[v] else 0
        return (a * pairs[v, w] / max(1, context[v]) + b * count[w] / words.tokens + c / (len(count) + 1)) / (a + b + c)

    for v in ["start", "never seen", *[w for w in count if w]]:
        assert sum(chance(v, w) for w in [*count, "never seen"]) == pytest.approx(1)
    got = {r.id: r.score for r in ngram_model.score_texts(df, "k", "text", F.col("held_out"), listed)[0].collect()}
    assert got == pytest.approx({k: sum(math.log10(chance(*p)) for p in zip(t, t[1:])) for k, t in enumerate(texts)})


def test_no_texts(spark):
    df = spark.createDataFrame([], "doc_id int, text string")
    assert ngram_model.score_texts(df, "doc_id", "text", F.lit(False))[0].count() == 0
