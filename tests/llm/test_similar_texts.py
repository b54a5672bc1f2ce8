"""Groups of similar texts against all pairs, on made-up texts."""

import random

import numpy as np
import pytest

from reviewlake.llm import similar_texts
from reviewlake.llm.signature_tree import spanning_links


def groups(sets, percent=75):
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                label = [label[i] if x == label[j] else x for x in label]
    return label


def same_partition(a, b):
    return len(set(zip(a, b))) == len(set(a)) == len(set(b))


@pytest.mark.parametrize("seed", range(4))
def test_tree_finds_all_links(seed):
    rnd = random.Random(seed)
    sets = []
    for _ in range(40):
        base = {rnd.randrange(2**64) for _ in range(rnd.choice([1, 5, 60, 500]))}
        for _ in range(rnd.choice([1, 2, 20])):
            sets.append({x if rnd.random() < rnd.choice([0.8, 0.9, 0.99]) else rnd.randrange(2**64) for x in base})
    given = np.arange(len(sets))
    given[1] = given[0]
    links = list(spanning_links([np.array(sorted(s), np.uint64) for s in sets], given, 75))
    for i, j in links:
        assert 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    label = given.tolist()
    for i, j in links:
        assert label[i] != label[j]
        label = [label[i] if x == label[j] else x for x in label]
    want = groups(sets)
    want = [want[0] if x == want[1] else x for x in want]
    assert same_partition(label, want)


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK", 7)
    rnd = random.Random(4)
    word = lambda: f"w{rnd.randrange(3000)}"
    passage = [word() for _ in range(30)]
    docs = []
    for _ in range(60):
        base = [word() for _ in range(rnd.choice([2, 6, 40, 90]))]
        if rnd.random() < 0.5:
            base += passage
        for _ in range(rnd.choice([1, 1, 2, 12])):
            docs.append([w if rnd.random() < 0.985 else word() for w in base])
    rnd.shuffle(docs)
    chain = [word() for _ in range(60)]
    for i in range(40):  # each is similar to the next, the ends are not
        docs.append(list(chain))
        chain[i] = word()
    texts = [(1000 - i, " ".join(rnd.choice([str.upper, str])(w) for w in d)) for i, d in enumerate(docs)]
    texts += [(2000, None), (2001, ""), (2002, " \n"), (2003, texts[0][1]), (5, texts[3][1]), (5, texts[3][1]), (2004, "one"), (2005, "ONE\t")]
    split = [(t or "").lower().split() for _, t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in split]
    label = groups(sets)
    ids = [i for i, _ in texts]
    want = sorted((i, len(s), min(j for j, y in zip(ids, label) if y == x)) for i, s, x in zip(ids, sets, label))
    df = spark.createDataFrame([(*t, "x") for t in texts], "doc_id int, text string, node string").repartition(5)
    got = similar_texts.similar_groups(df, "doc_id", "text").collect()
    assert sorted((r.id, r.n_shingles, r.component_id) for r in got) == want


def test_no_texts(spark):
    assert similar_texts.similar_groups(spark.createDataFrame([], "doc_id int, text string"), "doc_id", "text").count() == 0
