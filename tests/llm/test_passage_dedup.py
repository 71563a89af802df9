"""Repeated passages against a plain version, on small made-up rows with odd cases."""

import random
import re

import pytest

from doorknock.llm import passage_dedup
from doorknock.llm.passage_dedup import drop_repeated_passages


def plain(rows, width=13):
    """What stays of (doc_id, text) rows, judged window by window."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (i, _), w in zip(rows, words):
        for k in range(len(w) - width + 1) if i is not None else ():
            run = tuple(w[k:k + width])
            first[run] = min(i, first.get(run, i))
    out = []
    for (i, _), w in zip(rows, words):
        gone = set()
        for k in range(len(w) - width + 1) if i is not None else ():
            if first[tuple(w[k:k + width])] < i:
                gone |= set(range(k, k + width))
        out.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return out


def made_up(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice("abcdefgh") + str(draw.randrange(40)) for _ in range(n))


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id long, text string, key string, version int, spans int")
    order = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, drop_repeated_passages(docs).collect()), key=order) == sorted(plain(rows), key=order)


def test_equals_plain_version(spark):
    base, shared = made_up(1, 300).split(), made_up(2, 30)
    rows = [(10, " ".join(base)), (3, " ".join(base[:150] + ["new"] + base[151:])), (4, " ".join(base[20:33])), (5, " ".join(base[20:32]))]
    rows += [(20 + i, f"{made_up(100 + i, 20)}\n\t {shared}  {made_up(200 + i, i)}") for i in range(12)]
    rows += [(40, None), (41, ""), (42, " \n\t"), (43, "ünï çødé 漢字 " * 9), (44, "ünï çødé 漢字 " * 7), (45, "a " * 40), (46, "a " * 14)]
    rows += [(50, made_up(7, 30_000)), (51, made_up(7, 25_000) + " end"), (None, " ".join(base)), (10, " ".join(base)), (10, shared), (-7, shared.upper())]
    check(spark, rows)


def test_common_phrases_are_split_by_window(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "COMMON", 5)
    monkeypatch.setattr(passage_dedup, "AUTOMATON_WORDS", 100)
    shared = made_up(3, 25)
    check(spark, [(i, f"{made_up(i % 40, 9)} {shared} {made_up(90 + i % 7, 16)}") for i in range(120)])


@pytest.mark.parametrize("texts", [[], ["a b c"], [None, None]])
def test_nothing_repeated(spark, texts):
    check(spark, list(enumerate(texts)))
