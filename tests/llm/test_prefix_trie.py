"""Subtree sums and the trie of conversations against plain loops, on made-up turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from reviewlake.llm.prefix_trie import prefix_trie
from reviewlake.llm.tree_sums import subtree_sums


def shapes():
    rnd = random.Random(1)
    yield "chain", [None, *range(60)]
    yield "star", [None] + [0] * 60
    yield "random", [None, None] + [rnd.randrange(i) for i in range(2, 150)]
    yield "comb", [None] + [i - 1 if i % 2 else max(0, i - 2) for i in range(1, 80)]
    yield "none", []


@pytest.mark.parametrize("parents", [s[1] for s in shapes()], ids=[s[0] for s in shapes()])
def test_sums_of_all_subtrees(spark, parents):
    name = random.Random(3).sample(range(-(2**60), 2**60), len(parents))
    want = [[i, 1] for i in range(len(parents))]
    for i in reversed(range(len(parents))):
        if parents[i] is not None:
            want[parents[i]] = [a + b for a, b in zip(want[parents[i]], want[i])]
    rows = [(name[i], None if p is None else name[p], i, 1) for i, p in enumerate(parents)]
    df = spark.createDataFrame(rows, "id long, parent long, number long, one long")
    got = sorted(map(tuple, subtree_sums(df, ["number", "one"]).collect()))
    assert got == sorted((name[i], *w) for i, w in enumerate(want))


def expected(turns, conversations=()):
    convs = {c: [] for c in conversations if c is not None}
    for c, n, role, text in turns:
        if c is not None:
            convs.setdefault(c, []).append((n is not None, n, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(convs):
        said = tuple((r, t) for _, _, r, t in sorted(convs[c], key=lambda x: (x[0], x[1] or 0)))
        for d in range(len(said) + 1):
            members[said[:d]].append(c)
        ends[said].append(c)
    out = []
    for node, m in members.items():
        below = [x for x in members if x[: len(node)] == node]
        kids = {x for x in below if len(x) == len(node) + 1}
        leaves = sum(not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below) for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        sha = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        out.append((m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(kids), leaves, saved, sha))
    return sorted(out, key=repr)


def found(spark, turns, conversations=None):
    df = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, id long").repartition(4)
    extra = None if conversations is None else spark.createDataFrame([(c,) for c in conversations], "conv_id int")
    return sorted(map(tuple, prefix_trie(df, extra).collect()), key=repr)


def test_trie_matches_loops(spark):
    rnd = random.Random(6)
    turns = []
    for c in range(-20, 120):
        said = ["hello", "hé"] if rnd.random() < 0.4 else []
        said += [rnd.choice("ab") * rnd.choice([1, 3]) for _ in range(rnd.randrange(6))]
        turns += [(c * 997, n, rnd.choice(["user", "user", "user", None]), t) for n, t in enumerate(said)]
    long = [(n, "user", f"t{n}") for n in range(120)]
    turns += [(c, *t) for c in (9001, 9002) for t in long] + [(9003, None, "", None), (9003, 0, None, ""), (None, 0, "user", "lost")]
    turns.append((9002, 120, "user", "x" * 100000))
    rnd.shuffle(turns)
    conversations = [9001, 9100, 9101, None, 9100]
    assert found(spark, turns, conversations) == expected(turns, conversations)


def test_few_conversations(spark):
    assert found(spark, []) == []
    assert found(spark, [], [7]) == expected([], [7])
    one = [(1, 0, "user", "a"), (1, 1, "user", "b")]
    assert found(spark, one) == expected(one)


def test_ties_have_one_order(spark):
    turns = [(c, 0, "user", t) for c in range(6) for t in "abc"]
    assert [r[3] for r in found(spark, turns)] == [6] * 4
