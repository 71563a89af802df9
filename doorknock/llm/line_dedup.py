"""Remove lines that many documents repeat, keeping each in one document.

Two Bloom filters hold the lines seen in at least one and in at least two
documents.  They are built in segments: a line's hash names its segment, tasks
send each hash once, and whoever owns the segment sets the bits.  The joined
twice-seen filter goes to all tasks, and only lines it suspects are shuffled,
where their documents are counted exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorknock.llm.staging import Staging
from doorknock.llm.text_blocks import LOWER, SPACE, sorted_groups, span_hashes, text_blocks

SEGMENT_BITS = 20
BITS_PER_LINE = 16
# Beyond this many segments (32 MB of filter) more lines are suspected; the counts stay exact.
MOST_SEGMENTS = 256
PROBES = 3


def _lines(data: np.ndarray, offsets: np.ndarray, least: int):
    """Start and end of every line, each text's range of lines, and both hashes of the long ones' keys (else 0)."""
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(offsets, breaks, side="right") - 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    # A text's own start precedes the starts behind its line breaks; empty texts share positions with their neighbours.
    text = np.sort(np.concatenate([np.arange(len(offsets) - 1), owner]), kind="stable")
    first = np.searchsorted(text, np.arange(len(offsets)))
    ends = np.append(starts[1:] - 1, offsets[-1])
    last = first[1:] - 1
    ends[last] = offsets[1:]
    ink = np.flatnonzero(~SPACE[data])
    a, b = np.searchsorted(ink, starts), np.searchsorted(ink, ends) - 1
    full = a <= b
    begin = np.where(full, ink[np.minimum(a, len(ink) - 1)] if len(ink) else 0, 0)
    end = np.where(full, ink[b] + 1 if len(ink) else 0, 0)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = points[end] - points[begin] >= least
    keys = np.zeros((2, len(starts)), dtype=np.uint64)
    lower = LOWER[data]
    for variant in (0, 1):
        keys[variant, long] = span_hashes(lower, begin[long], end[long], variant) | np.uint64(1)
    return starts, ends, first, keys


def _document_keys(first: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, position) of each distinct long line of each text."""
    at = np.flatnonzero(keys[0])
    text = np.searchsorted(first, at, side="right") - 1
    order = np.lexsort((keys[0, at], text))
    at, text = at[order], text[order]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (keys[0, at[1:]] != keys[0, at[:-1]])
    return text[new], at[new]


def _probes(keys: np.ndarray) -> list[np.ndarray]:
    return [(keys >> np.uint64(1 + SEGMENT_BITS * p // 2)) & np.uint64((1 << SEGMENT_BITS) - 1) for p in range(PROBES)]


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    return ((keys >> np.uint64(48)) % np.uint64(segments)).astype(np.int64)


def _sightings(least: int):
    """Each task's distinct line hashes, with whether it met them in several documents."""
    def run(batches):
        for batch in batches:
            found = [np.zeros(0, dtype=np.uint64)]
            for _, data, offsets in text_blocks(batch.column("text")):
                _, _, first, keys = _lines(data, offsets, least)
                found.append(keys[0, _document_keys(first, keys)[1]])
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n > 1)], ["line", "again"])
    return run


def _filters(batches):
    """The twice-seen filter of each segment."""
    state: tuple | None = None
    for batch in batches:
        for part in sorted_groups(iter([batch]), "segment"):
            segment = part.column("segment")[0].as_py()
            if state is None or state[0] != segment:
                if state:
                    yield _packed(*state)
                state = (segment, np.zeros(1 << SEGMENT_BITS, dtype=bool), np.zeros(1 << SEGMENT_BITS, dtype=bool))
            _, once, twice = state
            keys, at, n = np.unique(part.column("line").to_numpy().view(np.uint64), return_inverse=True, return_counts=True)
            again = n > 1
            again[at[part.column("again").to_numpy()]] = True
            probes = _probes(keys)
            again |= np.logical_and.reduce([once[p] for p in probes])
            for p in probes:
                once[p] = True
                twice[p[again]] = True
    if state:
        yield _packed(*state)


def _packed(segment: int, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([segment]), pa.array([np.packbits(twice).tobytes()])], ["segment", "bits"])


def _suspects(least: int, filters):
    def run(batches):
        bits = filters.value
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                _, _, first, keys = _lines(data, offsets, least)
                text, at = _document_keys(first, keys)
                found = keys[0, at]
                base = _segment(found, len(bits))
                hit = np.ones(len(found), dtype=bool)
                for p in _probes(found):
                    hit &= (bits[base, p >> np.uint64(3)] >> (7 - (p & np.uint64(7)).astype(np.uint8))) & 1 == 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + text[hit])),
                     *(pa.array(keys[v, at[hit]].view(np.int64)) for v in (0, 1))], ["doc_id", "line", "check"])
    return run


def _rewrite(least: int):
    def run(batches):
        for batch in batches:
            dropped = batch.column("dropped")
            for row, data, offsets in text_blocks(batch.column("text")):
                starts, ends, first, keys = _lines(data, offsets, least)
                texts, counts = [], []
                for i in range(len(offsets) - 1):
                    gone = dropped[row + i].as_py()
                    raw = data[offsets[i]:offsets[i + 1]].tobytes()
                    if gone:
                        a, b = first[i], first[i + 1]
                        stay = ~np.isin(keys[0, a:b], np.array(gone, dtype=np.int64).view(np.uint64))
                        raw = b"\n".join(data[s:e].tobytes() for s, e in zip(starts[a:b][stay], ends[a:b][stay]))
                        counts.append(int((~stay).sum()))
                    else:
                        counts.append(0)
                    texts.append(raw)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), pa.array(texts, pa.binary()).cast(pa.string()),
                     pa.array(np.diff(first), pa.int64()), pa.array(counts, pa.int64())],
                    ["doc_id", "text", "n_lines", "n_dropped"])
    return run


def drop_repeated_lines(docs: DataFrame, least_length: int = 40, least_documents: int = 5) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) for every row of ``docs`` (doc_id, text, ...).

    Lines end at ``\\n``.  A line's key is the line without white space at its
    ends, A-Z lower-cased.  Keys of at least ``least_length`` characters found
    in at least ``least_documents`` documents lose all their lines except in
    the largest doc_id that holds them.  ``n_lines`` counts lines before that.
    A missing or empty text is one empty line.  Rows without a doc_id count as
    no document and keep their lines; rows with equal doc_id are one document."""
    spark = docs.sparkSession
    staging = Staging(spark)
    texts = docs.select("doc_id", "text")
    seen = staging.keep(texts.where("doc_id is not null").mapInArrow(_sightings(least_length), "line long, again boolean"))
    segments = min(MOST_SEGMENTS, seen.count() * BITS_PER_LINE // (1 << SEGMENT_BITS) + 1)
    segment = F.pmod(F.shiftrightunsigned("line", 48), F.lit(segments)).alias("segment")
    built = (seen.select(segment, "line", "again").repartition("segment").sortWithinPartitions("segment")
             .mapInArrow(_filters, "segment long, bits binary").collect())
    bits = np.zeros((segments, 1 << SEGMENT_BITS - 3), dtype=np.uint8)
    for r in built:
        bits[r["segment"]] = np.frombuffer(r["bits"], dtype=np.uint8)
    staging.release(seen)
    suspects = staging.keep(texts.where("doc_id is not null").mapInArrow(
        _suspects(least_length, spark.sparkContext.broadcast(bits)), "doc_id long, line long, check long"))
    # Written first, so that the join reads plain shuffles and Spark can split the partition of a very common line.
    repeated = staging.keep(suspects.distinct().groupBy("line", "check")
                            .agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
                            .where(F.col("n") >= least_documents))
    dropped = (suspects.join(repeated, ["line", "check"]).where("doc_id != keeper")
               .groupBy("doc_id").agg(F.collect_set("line").alias("dropped")))
    # The lists grow with the corpus, so they are never broadcast: texts and lists meet by doc_id at every size.
    return (texts.join(staging.keep(dropped).hint("merge"), "doc_id", "left")
            .mapInArrow(_rewrite(least_length), "doc_id long, text string, n_lines long, n_dropped long"))
