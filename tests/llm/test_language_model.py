"""Scores of the byte context tree against a plain recursive version."""

import math
from collections import Counter

import pytest

from doorknock.llm.language_model import score_texts

LONGEST = 5


def estimate(zeros, ones):
    return (math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1)) - math.log(math.pi)


class Plain:
    """Context-tree weighting by its definition, one context at a time."""

    def __init__(self, texts):
        self.counts, self.longer = {}, {}
        for text in texts:
            data = b"\xff" * LONGEST + text.encode() + b"\xff"
            for i in range(LONGEST, len(data)):
                for n in range(LONGEST + 1):
                    context = data[i - n:i]
                    self.counts.setdefault(context, Counter())[data[i]] += 1
                    if n:
                        self.longer.setdefault(context[1:], set()).add(context)
        self.weights = {}

    def decision(self, context, prefix, k):
        """Counts of zeros and ones after the first ``k`` bits of a byte."""
        below = {b: n for b, n in self.counts.get(context, {}).items() if b >> (8 - k) == prefix}
        ones = sum(n for b, n in below.items() if b >> (7 - k) & 1)
        return sum(below.values()) - ones, ones

    def weight(self, context):
        """(log weight, share of the context's own estimate)"""
        if context not in self.weights:
            own = sum(estimate(*self.decision(context, prefix, k)) for k in range(8)
                      for prefix in {b >> (8 - k) for b in self.counts[context]})
            if len(context) == LONGEST:
                self.weights[context] = own, 1.0
            else:
                longer = sum(self.weight(c)[0] for c in self.longer[context])
                top = max(own, longer)
                total = top + math.log((math.exp(own - top) + math.exp(longer - top)) / 2)
                self.weights[context] = total, math.exp(own - total) / 2
        return self.weights[context]

    def probability(self, before, byte, n=0):
        context = before[len(before) - n:]
        own = 1.0
        for k in range(8):
            counts = self.decision(context, byte >> (8 - k), k)
            own *= (counts[byte >> (7 - k) & 1] + 0.5) / (sum(counts) + 1)
        if n == LONGEST or before[len(before) - n - 1:] not in self.counts:
            return own
        share = self.weight(context)[1]
        return share * own + (1 - share) * self.probability(before, byte, n + 1)

    def score(self, text):
        data = b"\xff" * LONGEST + (text or "").encode() + b"\xff"
        return sum(math.log10(self.probability(data[i - LONGEST:i], data[i])) for i in range(LONGEST, len(data)))


def test_scores_equal_plain_weighting(spark):
    texts = ["the cat sat on the mat", "the dog sat on the log, the cat did not", "", None, "Ünïcode — ẞ", "zzz qqq the cat",
             "the cat sat on the mat", "on the other hand " * 6]
    train = [True, True, True, True, False, False, False, True]
    docs = spark.createDataFrame([(i, t, k, "x") for i, (t, k) in enumerate(zip(texts, train))],
                                 "doc_id long, text string, train boolean, block string")
    plain = Plain([t or "" for t, k in zip(texts, train) if k])
    got = {r["doc_id"]: r["score"] for r in score_texts(docs).collect()}
    assert got.keys() == set(range(len(texts)))
    for i, text in enumerate(texts):
        assert got[i] == pytest.approx(plain.score(text), rel=1e-5), text


def test_without_training_texts_every_byte_is_equally_likely(spark):
    docs = spark.createDataFrame([(1, "abc", False), (2, None, None)], "doc_id long, text string, train boolean")
    got = {r["doc_id"]: r["score"] for r in score_texts(docs).collect()}
    assert got == {1: pytest.approx(-4 * math.log10(256)), 2: pytest.approx(-math.log10(256))}
    assert score_texts(docs.where("false")).collect() == []
