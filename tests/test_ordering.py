"""Distributed numbering and packing against plain sequential versions."""

import random

from pyspark.sql import functions as F

from doorknock.operators.ordering import next_fit, rank_within


def sequential_pack(sizes, capacity):
    out, count, fill = [], 0, 0
    for x in sizes:
        if fill == 0 or fill + x > capacity:
            count, fill = count + 1, x
        else:
            fill += x
        out.append(count)
    return out


def test_pack_examples(spark):
    for sizes, capacity, want in (([1] * 5, 2, [1, 1, 2, 2, 3]), ([3, 3, 3, 7, 1, 4], 5, [1, 2, 3, 4, 5, 5])):
        df = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "i int, s int")
        got = [r["b"] for r in next_fit(df, [], ["i"], "s", capacity, "b", buckets=3).orderBy("i").collect()]
        assert got == want


def test_pack_matches_sequential_with_hot_partition(spark):
    rng = random.Random(7)
    rows = []
    for part, n in (("hot", 900), ("a", 40), (None, 25), ("b", 1)):
        rows += [(part, i, rng.choice([1, 2, 3, 5, 8, 60, 120])) for i in range(n)]
    df = spark.createDataFrame(rows, "p string, i int, s int")
    got = {(r["p"], r["i"]): r["b"] for r in next_fit(df, ["p"], ["i"], "s", 100, "b", buckets=7).collect()}
    for part in ("hot", "a", None, "b"):
        items = sorted((i, s) for p, i, s in rows if p == part)
        want = sequential_pack([s for _, s in items], 100)
        assert [got[(part, i)] for i, _ in items] == want


def test_rank_within_matches_sorting(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", None]) if k % 3 else "x", rng.randint(0, 50), k) for k in range(700)]
    df = spark.createDataFrame(rows, "p string, v int, k int")
    got = {r["k"]: r["r"] for r in rank_within(df, ["p"], ["v", "k"], "r", buckets=5).collect()}
    for part in ("x", "y", None):
        ordered = sorted((v, k) for p, v, k in rows if p == part)
        assert [got[k] for _, k in ordered] == list(range(1, len(ordered) + 1))
    assert rank_within(df, [], [F.col("k").desc()], "r", buckets=4).where("k = 699").first()["r"] == 1
