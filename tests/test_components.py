"""Connected components against a plain walk, on long chains and hubs."""

import random

from reviewlake.operators.components import connected_components


def by_hand(edges):
    label = {x: x for e in edges for x in e if e[0] != e[1]}
    changed = True
    while changed:
        changed = False
        for a, b in [*edges, *reversed(edges)]:
            if a != b and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_chains_and_hubs(spark):
    rnd = random.Random(2)
    names = rnd.sample(range(10_000), 900)
    edges = [(names[i], names[i + 1]) for i in range(400)]
    edges += [(names[500], names[i]) for i in range(501, 600)]
    edges += [(rnd.choice(names[600:]), rnd.choice(names[600:])) for _ in range(200)]
    edges += edges[:3] + [(names[3], names[3])]
    rnd.shuffle(edges)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == by_hand(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
