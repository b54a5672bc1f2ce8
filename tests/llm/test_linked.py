"""Groups of linked nodes against a plain loop, on made-up links."""

import random

import pytest

from reviewlake.llm import linked


@pytest.mark.parametrize("at_once", [0, 1 << 20])
def test_components(spark, monkeypatch, at_once):
    monkeypatch.setattr(linked, "AT_ONCE", at_once)
    rnd = random.Random(at_once)
    names = [rnd.randrange(-(2**62), 2**62) for _ in range(400)]
    links = [(names[i], names[i + 1]) for i in range(100)]  # a chain
    links += [(names[150], names[i]) for i in range(151, 220)]  # a star
    links += [(rnd.choice(names[230:]), rnd.choice(names[230:])) for _ in range(90)]
    links += links[:5]
    label = {}
    for a, b in links:
        if a != b:
            old = {label.setdefault(a, a), label.setdefault(b, b)}
            label = {k: min(old) if v in old else v for k, v in label.items()}
    least = {}
    for k, v in label.items():
        least[v] = min(least.get(v, k), k)
    rnd.shuffle(links)
    got = linked.components(spark.createDataFrame(links, "a long, b long").repartition(6)).collect()
    assert sorted(map(tuple, got)) == sorted((k, least[v]) for k, v in label.items())


def test_no_links(spark):
    assert linked.components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
