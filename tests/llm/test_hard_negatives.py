"""Mined negatives against scoring all pairs, on made-up vectors with ties and odd rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from doorknock.llm import hard_negatives
from doorknock.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, vector int"


def plain(rows, every, scale=256):
    rows = [(i, [math.floor(scale * x) for x in v], k) for i, v, k in rows
            if None not in (i, v, k) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, a, k in rows:
        if i % every:
            continue
        order = sorted((-sum(x * y for x, y in zip(a, v)), j, other) for j, v, other in rows)
        for p, j, _ in [r for r in order if r[2] == k and r[1] != i][:5]:
            good = [r for r in order if r[2] != k and 30 * -p <= 100 * -r[0] <= 90 * -p]
            out += [(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(good[:10], 1)]
    return out


@pytest.mark.parametrize("dimensions, size", [(16, 0.3), (5, 1.0), (12, 1e4)])
def test_equals_all_pairs(spark, monkeypatch, dimensions, size):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "TABLE_ANCHORS", 7)
    draw = random.Random(dimensions)
    near = lambda k: [round(size * (draw.gauss(0, 1) + (j % 4 == k)), 1 if size == 1 else 6) for j in range(dimensions)]
    rows = [(i, near(i % 4), i % 4) for i in range(300)]
    rows += [(300, None, 1), (310, [None] * dimensions, 1), (320, [math.nan] * dimensions, 2), (330, [math.inf] * dimensions, 2),
             (340, near(1), None), (None, near(1), 1), (350, near(1)[:3], 1), (360, [], 1)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in docs.collect()]
    got = [tuple(r) for r in mine_hard_negatives(docs, F.col("vec_id") % 10 == 0).collect()]
    assert sorted(got) == sorted(plain(rows, 10)) and got


def test_nothing_to_mine(spark):
    docs = spark.createDataFrame([(1, [1.0], 1, "x", 1), (10, [1.0], 1, "x", 1)], SCHEMA)
    for some in (docs, docs.limit(0), docs.where("vec_id = 1"), docs.where("vec_id = 10")):
        assert mine_hard_negatives(some, F.col("vec_id") % 10 == 0).count() == 0
