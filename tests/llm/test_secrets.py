"""Secrets in texts that share a batch; all keys and digests are made up for the tests."""

from itertools import product

import numpy as np

from reviewlake.llm.secret_scan import find_secrets, viterbi


def test_best_tags_of_all_lines():
    rnd = np.random.default_rng(2)
    line = np.repeat(np.arange(200), rnd.integers(1, 5, 200))
    for _ in range(5):
        score, pairs = rnd.normal(size=(len(line), 3)) - [0, 1, 1], rnd.normal(size=(3, 3)) * 2
        tags = viterbi(score, line, pairs)
        for k in range(200):
            s = score[line == k]
            total = lambda path: sum(s[i, t] for i, t in enumerate(path)) + sum(pairs[a, b] for a, b in zip(path, path[1:]))
            assert tuple(tags[line == k]) == max(product(range(3), repeat=len(s)), key=total)


def test_digest_after_a_text_that_ends_in_a_hex_digit(spark):
    digest = "0123456789abcdef" * 2
    texts = ["it was made", digest + " is a digest", "", "cafe", digest[:23], "e", digest, None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    got = {r.id: [(s.start, s.end) for s in r.secrets if s.kind == "hex"] for r in find_secrets(df, "doc_id", "text").collect()}
    assert got == {i: [(0, 32)] if i in (1, 6) else [] for i in range(len(texts))}
