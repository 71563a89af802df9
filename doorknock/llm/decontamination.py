"""Find benchmark passages in training text, tolerating substituted words.

Spaced seeds: fixed masks of word positions, some of them ignored, are hashed
at every position of the benchmark items and of the documents.  Equal hashes
propose an alignment of a document with an item; the words around the hit are
then compared along it, so a passage with replaced words is found as long as
one mask falls on unchanged words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorknock.llm.text_blocks import PUNCTUATION, lowered, mix, span_hashes, text_blocks, words

# 1: the word counts; 0: any word may stand there.  One of them fits any seven words
# with one replaced and any eleven with two replaced.
MASKS = ("11111", "110111", "1101011", "1010101011", "11000110001")
# Text of benchmark items that one pass over the documents holds in memory.
ITEM_BYTES = 16 << 20

_random = np.random.default_rng(31)
_PLACE = _random.integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
_FILTER_BITS = 22


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The hash of ``mask`` laid at every word position."""
    n = max(0, len(hashes) - len(mask) + 1)
    total = np.full(n, np.uint64(int(mask, 2)))
    for j in (j for j, kept in enumerate(mask) if kept == "1"):
        total += hashes[j:j + n] * _PLACE[j]
    return mix(total)


def _hashed(column: pa.Array):
    """Per block of texts: first row, word hashes, and each text's range of them."""
    for row, data, offsets in text_blocks(column):
        data = lowered(data)
        starts, ends, first = words(data, offsets, PUNCTUATION)
        yield row, span_hashes(data, starts, ends), first


class _Items:
    """Benchmark items with their seeds sorted by hash."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids, self.words = ids, []
        for _, hashes, first in _hashed(pa.array(texts, pa.string())):
            self.words += [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
        self.index = []
        for mask in MASKS:
            found = [_seeds(w, mask) for w in self.words]
            seeds = np.concatenate([*found, np.zeros(0, dtype=np.uint64)])
            item = np.repeat(np.arange(len(found)), [len(f) for f in found])
            at = np.concatenate([*(np.arange(len(f)) for f in found), np.zeros(0, dtype=np.int64)]).astype(np.int64)
            order = np.argsort(seeds, kind="stable")
            present = np.zeros(1 << _FILTER_BITS, dtype=bool)
            present[seeds >> np.uint64(64 - _FILTER_BITS)] = True
            self.index.append((present, seeds[order], item[order], at[order]))

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(word position, item, position of the item's first word on that alignment)."""
        for mask, (present, seeds, item, at) in zip(MASKS, self.index):
            laid = _seeds(hashes, mask)
            here = np.flatnonzero(present[laid >> np.uint64(64 - _FILTER_BITS)])
            low = np.searchsorted(seeds, laid[here], "left")
            n = np.searchsorted(seeds, laid[here], "right") - low
            pick = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            here = np.repeat(here, n)
            yield here, item[pick], here - at[pick]


def _best_overlap(same: np.ndarray) -> tuple[int, int, int]:
    """(matching words, start, end) of the best stretch: +1 for a match, -1 for a replaced word."""
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -1))])
    low = np.minimum.accumulate(total)
    end = int(np.argmax(total - low))
    start = int(np.flatnonzero(total[:end + 1] == low[end])[-1])
    return int(same[start:end].sum()), start, end


def _overlaps(items, min_words: int, min_share: float):
    def run(batches):
        known = items.value
        for batch in batches:
            ids = batch.column("doc_id")
            out: dict[tuple, tuple] = {}
            for row, hashes, first in _hashed(batch.column("text")):
                found = [np.stack(h, axis=1) for h in known.hits(hashes)]
                found = np.concatenate(found)
                doc = np.searchsorted(first, found[:, 0], side="right") - 1
                for d, item, start in np.unique(np.stack([doc, found[:, 1], found[:, 2]], axis=1), axis=0).tolist():
                    other = known.words[item]
                    a, b = max(start, int(first[d])), min(start + len(other), int(first[d + 1]))
                    same = hashes[a:b] == other[a - start:b - start]
                    n, s, e = _best_overlap(same)
                    if n < min_words and same.sum() >= min_share * len(other):
                        where = np.flatnonzero(same)
                        n, s, e = len(where), int(where[0]), int(where[-1]) + 1
                    elif n < min_words:
                        n = 0
                    if n:
                        key = (row + d, item)
                        out[key] = max(out.get(key, (0,)), (n, int(a - first[d] + s), int(a - first[d] + e), len(other)))
            rows = list(out.items())
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array([k[0] for k, _ in rows], pa.int64())),
                 pa.array([known.ids[k[1]] for k, _ in rows], pa.int64()),
                 *(pa.array([v[j] for _, v in rows], pa.int64()) for j in range(4))],
                ["doc_id", "item_id", "matched_words", "first_word", "end_word", "item_words"])
    return run


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 10, min_share: float = 0.75) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text, ...).

    One row per document and item that share a stretch of at least
    ``min_words`` equal words in which more words agree than differ, or
    ``min_share`` of the item's words in their places (what a short item can
    show): doc_id, item_id, matched_words, the word range in
    the document, item_words.  Words are runs of letters and digits in
    lower case.  Missing and empty texts match nothing, nor does an item of
    fewer than five words; equal rows are reported once each.

    The items are taken in blocks of bounded size, each against all documents."""
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // ITEM_BYTES + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        known = spark.sparkContext.broadcast(_Items([r[0] for r in rows], [r[1] for r in rows]))
        part = docs.select("doc_id", "text").mapInArrow(
            _overlaps(known, min_words, min_share),
            "doc_id long, item_id long, matched_words long, first_word long, end_word long, item_words long")
        found = part if found is None else found.union(part)
    return found
