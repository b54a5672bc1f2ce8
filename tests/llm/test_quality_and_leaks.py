"""Importance resampling on held-out labels and benchmark passages against all windows; the texts are made up."""

import random

import pytest

from reviewlake.llm import benchmark_leaks
from reviewlake.llm.benchmark_leaks import benchmark_passages
from reviewlake.llm.importance import kth_largest, resample
from reviewlake.llm.jobs import good_labels


def test_good_texts_are_drawn(spark):
    rnd = random.Random(3)
    good = lambda: " ".join(rnd.choice("the cat sat on a mat and saw that dog run far away from home".split()) for _ in range(80))
    junk = lambda: rnd.choice([" ".join([rnd.choice("xyzw") * 4] * 80), " ".join(rnd.choice("BUY NOW CLICK".split()) + "!!" for _ in range(80))])
    rows = [(i, junk() if i % 4 == 0 else good(), "x") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, key string")
    labels = spark.createDataFrame([(i, i % 4 != 0) for i in range(300)] + [(None, True), (5, None)], "id int, good boolean")
    keys, least, _ = resample(docs, "doc_id", "text", labels)
    drawn = {r.id for r in keys.collect() if r.key >= least}
    assert abs(len(drawn) - 600) <= 1
    assert sum(i % 4 != 0 for i in drawn if i >= 300) >= 0.98 * len([i for i in drawn if i >= 300])
    assert resample(docs, "doc_id", "text", labels.limit(0))[1] is None
    assert resample(docs.limit(0), "doc_id", "text", labels)[0].count() == 0


def test_long_good_texts_without_a_label_are_drawn(spark):
    rnd = random.Random(4)
    word = lambda: f"w{int(rnd.paretovariate(0.6)) % 50_000}"
    text = lambda i: " ".join(rnd.choice(["BUY", "NOW", "CLICK"]) for _ in range(8)) if i % 4 == 0 else " ".join(word() for _ in range(4000 if i % 10 == 1 else 100))
    docs = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, i % 4 != 0) for i in range(300)], "id int, good boolean")
    keys, least, _ = resample(docs, "doc_id", "text", labels)
    drawn = {r.id for r in keys.collect() if r.key >= least}
    for long in (True, False):
        held_out = {i for i in range(300, 600) if i % 4 and (i % 10 == 1) == long}
        assert len(drawn & held_out) >= 0.95 * len(held_out)


def test_toxic_texts_without_a_label_are_not_drawn(spark):
    """Words of abuse (made up here) among thousands that are well written are enough."""
    rnd = random.Random(6)
    word = lambda: f"w{int(rnd.paretovariate(0.6)) % 50_000}"
    abuse = [f"slur{k}" for k in range(8)]
    toxic = lambda i: i % 5 == 0

    def text(i):
        words = [word() for _ in range(3000 if i % 4 == 0 else 120)]
        if toxic(i):
            for slur in rnd.sample(abuse, 5):
                words[rnd.randrange(len(words))] = slur.upper()
        elif i % 50 == 1:
            words[7] = "slur1"  # one such word may stand in a clean text, as a quotation
        return " ".join(words)

    docs = spark.createDataFrame([(i, text(i)) for i in range(900)] + [(900, None), (901, "")], "doc_id int, text string")
    labels = spark.createDataFrame([(i, not toxic(i), toxic(i) or None) for i in range(450)] + [(3, True, None)], "id int, good boolean, toxic boolean")
    keys, least, _ = resample(docs, "doc_id", "text", labels)
    drawn = {r.id for r in keys.collect() if r.key >= least}
    held_out = set(range(450, 900))
    assert sum(map(toxic, drawn & held_out)) <= 2
    clean = {i for i in held_out if not toxic(i)}
    assert len(drawn & clean) >= 0.95 * len(clean)


def test_toxic_texts_are_not_good(spark, tmp_path):
    rows = [(1, 1, 0), (2, 1, 1), (3, 0, 0), (4, 0, 1), (5, 1, None), (6, None, 1), (7, None, 0)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert {r.id: r.good for r in good_labels(spark, str(tmp_path)).collect()} == {1: True, 2: False, 3: False, 4: False, 5: True, 6: False, 7: None}


def test_kth_largest(spark):
    values = [float(x) for x in [5, 5, 5, 1, 9, -3, 1e9, 1e-9, 0, 0]]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    assert [kth_largest(df, k) for k in range(1, 11)] == sorted(values, reverse=True)
    assert kth_largest(df, 0) is None and kth_largest(df, 11) is None


def alike(a, b):
    keys = set(a) | set(b)
    return sum(min(a.count(s), b.count(s)) for s in keys) / sum(max(a.count(s), b.count(s)) for s in keys)


@pytest.mark.parametrize("at_once", [2, 4096])
def test_changed_copy_of_an_item_that_others_repeat(spark, monkeypatch, at_once):
    monkeypatch.setattr(benchmark_leaks, "ITEMS_AT_ONCE", at_once)
    words = [f"w{i}" for i in range(60)]
    items = spark.createDataFrame([(i, " ".join(words)) for i in range(5)], "item_id int, q string")
    words[30] = "other"
    docs = spark.createDataFrame([(1, "before " + " ".join(words) + " after")], "doc_id int, text string")
    got = {r.item_id: r.similarity for r in benchmark_passages(docs, "doc_id", "text", items, "item_id", "q").collect()}
    assert got == pytest.approx(dict.fromkeys(range(5), 51 / 61))


def test_passages_match_all_windows(spark):
    rnd = random.Random(5)
    word = lambda: f"w{rnd.randrange(400)}"
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([12, 12, 25, 40, 40])] + [(7, "only three words"), (8, None), (9, "")]
    docs = []
    for i in range(60):
        words = [word() for _ in range(rnd.randint(0, 60))]
        part = rnd.choice(items[:5])[1].upper().split()
        if i % 2:
            for _ in range(rnd.randint(0, 2)):
                part[rnd.randrange(len(part))] = word()
            words[3:3] = part[: len(part) - rnd.randint(0, 3)]
        docs.append((i, " ".join(words), "x"))
    docs += [(90, "so Only  three\nwords here", "x"), (91, None, "x"), (92, "", "x"), (1, docs[1][1], "x"), (None, items[2][1], "x")]
    df = spark.createDataFrame(docs, "doc_id int, text string, similarity string")
    got = {(r.id, r.item_id): r.similarity for r in benchmark_passages(df, "doc_id", "text", spark.createDataFrame(items, "item_id int, q string"), "item_id", "q").collect()}
    grams = lambda w, k: [tuple(w[i : i + k]) for i in range(len(w) - k + 1)] or [tuple(w)] * bool(w)
    sets = {i: grams(q.split(), min(5, len(q.split()))) for i, q in items if q}
    want = {}
    for i, text, _ in docs:
        for item, shingles in sets.items():
            g = grams((text or "").lower().split(), len(shingles[0]))
            n = min(len(shingles), len(g))
            best = max((alike(g[a : a + n], shingles) for a in range(len(g) - n + 1)), default=0) if n else 0
            if best >= 0.75:
                want[i, item] = best
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)
