"""Order operators: results do not depend on partitioning; scans match brute force."""

import random

from pyspark.sql import functions as F

from reviewlake.operators.ordering import first_per_key, global_index, running_max_before, running_total
from reviewlake.plans.captures import gaps_of


def test_first_per_key_is_partition_independent(spark):
    rows = [(k % 3, k, f"t{k}") for k in range(50)] + [(0, -1, "first")]
    df = spark.createDataFrame(rows, "key int, ord int, txt string")
    a = sorted(map(tuple, first_per_key(df, ["key"], ["ord"]).collect()))
    b = sorted(map(tuple, first_per_key(df.repartition(7), ["key"], ["ord"]).collect()))
    assert a == b and (0, -1, "first") in a


def test_running_total_matches_python(spark):
    rnd = random.Random(1)
    rows = [("k" + str(rnd.randint(0, 3)), p, rnd.randint(0, 9)) for p in rnd.sample(range(1, 20000), 300)]
    df = spark.createDataFrame(rows, "key string, page int, n int").repartition(5)
    got = {(r.key, r.page): r.total for r in running_total(df, ["key"], "page", "n", "total", block=64).collect()}
    for key, page, _ in rows:
        assert got[(key, page)] == sum(n for k, p, n in rows if k == key and p <= page)


def test_running_max_before_matches_python(spark):
    rnd = random.Random(2)
    rows = [("s", i * 3 + rnd.randint(0, 2), rnd.randint(0, 100)) for i in range(200)]
    df = spark.createDataFrame(rows, "src string, seq long, v long")
    got = {r.seq: r.high for r in running_max_before(df, ["src"], "seq", "v", "high", F.floor(F.col("seq") / 50)).collect()}
    for _, seq, _ in rows:
        before = [v for _, s, v in rows if s < seq]
        assert got[seq] == (max(before) if before else None)


def test_global_index_orders_rows(spark):
    df = spark.createDataFrame([(f"t{i}", i % 7) for i in range(100)], "term string, c int")
    got = global_index(df, [F.desc("c"), F.asc("term")], "id").orderBy("id").collect()
    assert [r.id for r in got] == list(range(100))
    assert [r.term for r in got] == [t for t, _ in sorted(((f"t{i}", i % 7) for i in range(100)), key=lambda x: (-x[1], x[0]))]


def test_gaps_match_brute_force(spark):
    pages = [("s", "a", p) for p in [2, 3, 7, 7, 10]] + [("s", "b", p) for p in [1, 2, 3]] + [("s", "c", 5)]
    df = spark.createDataFrame(pages, "source string, key_value string, page_no int")
    got = sorted((r.key_value, r.gap_start, r.gap_end, r.pages) for r in gaps_of(df).collect())
    assert got == [("a", 1, 1, 1), ("a", 4, 6, 3), ("a", 8, 9, 2), ("c", 1, 4, 4)]
