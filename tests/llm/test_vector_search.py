"""Search for inner products against a look at all pairs, on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import vector_search
from reviewlake.llm.vector_search import BallTree, nearest


def expected(rows, k, every):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in whole:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def found(df, k, every):
    return sorted(map(tuple, nearest(df, "id", "vec", F.col("id") % every == 0, k).collect()))


@pytest.mark.parametrize("leaf", [1, 3, 64])
def test_tree_finds_the_best(monkeypatch, leaf):
    monkeypatch.setattr(vector_search, "LEAF", leaf)
    rng = np.random.default_rng(leaf)
    points = np.floor(rng.normal(size=(300, 5)) * 20)
    points[100:180] = points[0]
    ids = rng.permutation(300)
    tree = BallTree(ids, points)
    for query in points[::10]:
        scores = points @ query
        order = np.lexsort((ids, -scores))
        got = tree.best(query, -1, 7, None, 0)
        assert got[0].tolist() == ids[order[:7]].tolist() and got[1].tolist() == scores[order[:7]].tolist()
        better = tree.best(query, -1, 7, int(scores[order[4]]), int(ids[order[4]]))
        assert better[0].tolist() == ids[order[:4]].tolist()


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 40)
    monkeypatch.setattr(vector_search, "LEAF", 4)
    rnd = random.Random(5)
    common = [rnd.gauss(0, 1) for _ in range(6)]
    rows = [(i, common if rnd.random() < 0.3 else [rnd.gauss(0, 1) for _ in range(6)]) for i in range(-50, 350)]
    # Odd rows: no vector, components that are missing or not finite, short and huge vectors.
    rows += [(500, None), (505, [None] * 6), (510, [math.nan] + [1.0] * 5), (515, [math.inf] * 6), (None, common), (520, []), (525, [3.0]), (530, [2.0**24] * 6)]
    df = spark.createDataFrame([(*r, 0, 0) for r in rows], "id long, vec array<double>, shard int, score int").repartition(5)
    assert found(df, 10, 5) == expected(rows, 10, 5)


def test_few_and_no_rows(spark):
    rows = [(0, [1.0, 2.0]), (1, [0.5, -1.0]), (2, [0.0, 0.0])]
    df = spark.createDataFrame(rows, "id int, vec array<float>")
    assert found(df, 10, 2) == expected(rows, 10, 2)
    assert found(df.where("id < 0"), 10, 2) == []
