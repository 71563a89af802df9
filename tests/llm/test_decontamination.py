"""Benchmark passages with replaced words, against trying every alignment."""

import itertools
import random

from doorknock.llm.decontamination import benchmark_overlaps


def best_total(same):
    """Matching words of the stretch with the most matches over mismatches, and that difference."""
    return max((sum(1 if s else -1 for s in same[a:b]), sum(same[a:b])) for a in range(len(same)) for b in range(a + 1, len(same) + 1))


def overlap(doc, item, min_words=10, share=0.75):
    found = False
    for start in range(1 - len(item), len(doc)):
        same = [doc[start + i] == w for i, w in enumerate(item) if 0 <= start + i < len(doc)]
        found = found or sum(same) >= share * len(item) or sum(same) >= min_words and best_total(same)[1] >= min_words
    return found


def test_short_items_with_replaced_words(spark):
    chance = random.Random(4)
    word = lambda: f"w{chance.randrange(4000)}"
    items = {n: [word() for _ in range(n)] for n in (5, 7, 9, 11, 13, 30)}
    docs = []
    for n, item in items.items():
        for count in (0, 1, 2, 4):
            places = list(itertools.combinations(range(n), count))
            for bad in chance.sample(places, min(len(places), 40)):
                changed = [f"x{i}" if i in bad else w for i, w in enumerate(item)]
                docs.append((n, count, [word() for _ in range(chance.randrange(9))] + changed + [word() for _ in range(6)]))
    table = spark.createDataFrame([(i, " ".join(d)) for i, (_, _, d) in enumerate(docs)] + [(-1, None), (-2, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmark_overlaps(table, bench).collect()}
    want = {(i, n) for i, (_, _, d) in enumerate(docs) for n, item in items.items() if overlap(d, item)}
    assert got <= want
    # Seeds find every item of seven words with one replaced and of eleven with two.
    sure = {(i, n) for i, (n, count, _) in enumerate(docs) if count <= (n >= 7) + (n >= 11)}
    assert sure <= want and sure <= got
