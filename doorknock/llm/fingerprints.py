"""Document fingerprints from prefix polynomial hashes.

``PrefixHashes`` keeps, for every prefix of a text, its polynomial hash under
two bases.  Any span's hash is then a difference of two entries, so spans are
compared in constant time and the longest common extension of two positions is
found by binary search.  A fingerprint holds the smallest hashes among all
spans of 16 characters; two fingerprints estimate the share of spans that
their texts have in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN = 16
KEPT = 48
DOCUMENTS_PER_BLOCK = 1000

PRIME = (1 << 31) - 1
BASES = (1_000_003, 1_299_709_373)
_tables: list[list[np.ndarray]] = [[np.ones(1, dtype=np.uint64)] * 2 for _ in BASES]


def _powers(n: int) -> list[list[np.ndarray]]:
    """Per base: its powers and those of its inverse, modulo the prime."""
    while len(_tables[0][0]) < n:
        for base, pair in zip(BASES, _tables):
            for side, b in enumerate((base, pow(base, -1, PRIME))):
                old = pair[side]
                pair[side] = np.concatenate([old, old * np.uint64(pow(b, len(old), PRIME)) % np.uint64(PRIME)])
    return _tables


def _reduced(x: np.ndarray) -> np.ndarray:
    """x modulo the prime, by adding the high bits to the low ones."""
    prime, bits = np.uint64(PRIME), np.uint64(31)
    x = (x & prime) + (x >> bits)
    x = (x & prime) + (x >> bits)
    x[x >= prime] -= prime
    return x


class PrefixHashes:
    """Hashes of all prefixes of a text, by code points."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(points)
        self.prefix = []
        for powers, _ in _powers(self.length + 1):
            sums = np.zeros(self.length + 1, dtype=np.uint64)
            np.cumsum(_reduced(points * powers[:self.length]), out=sums[1:])
            self.prefix.append(_reduced(sums))

    def spans(self, starts: np.ndarray, length: int) -> np.ndarray:
        """62-bit hashes of the spans of ``length`` that begin at ``starts``; equal spans have equal hashes."""
        out = np.zeros(len(starts), dtype=np.uint64)
        for prefix, (_, inverse) in zip(self.prefix, _powers(self.length + 1)):
            part = _reduced(prefix[starts + length] + np.uint64(PRIME) - prefix[starts])
            out = (out << np.uint64(31)) | _reduced(part * inverse[starts])
        return out

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all spans of ``length``; of the whole text if it is shorter."""
        length = min(length, self.length)
        n = self.length - length + 1
        out = np.zeros(n, dtype=np.uint64)
        for prefix, (_, inverse) in zip(self.prefix, _powers(self.length + 1)):
            part = _reduced(prefix[length:] + np.uint64(PRIME) - prefix[:n])
            out = (out << np.uint64(31)) | _reduced(part * inverse[:n])
        return out


def span_equal(a: PrefixHashes, i: int, b: PrefixHashes, j: int, length: int) -> bool:
    """Whether ``length`` characters from i in a and from j in b are the same."""
    if i + length > a.length or j + length > b.length:
        return False
    return bool(a.spans(np.array([i]), length)[0] == b.spans(np.array([j]), length)[0])


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many characters agree from i in a and from j in b on."""
    low, high = 0, min(a.length - i, b.length - j)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if span_equal(a, i, b, j, middle) else (low, middle - 1)
    return low


def sketch(hashes: PrefixHashes) -> np.ndarray:
    """The smallest distinct 32-bit span hashes of a text, sorted; none for an empty text."""
    if not hashes.length:
        return np.zeros(0, dtype=np.uint32)
    mixed = (hashes.windows(SPAN) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
    if len(mixed) > 4 * KEPT:
        # Repeated spans may fill the front; then all spans are looked at.
        front = np.unique(np.partition(mixed, 4 * KEPT)[:4 * KEPT])
        if len(front) >= KEPT:
            return front[:KEPT]
    return np.unique(mixed)[:KEPT]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of spans, 0 to 1, that two texts have in common, from their sketches."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = np.union1d(a, b)
    if len(a) == KEPT or len(b) == KEPT:
        union = union[:KEPT]
    both = np.isin(union, a, assume_unique=True) & np.isin(union, b, assume_unique=True)
    jaccard = float(both.sum()) / len(union)
    return 2 * jaccard / (1 + jaccard)


def fingerprint(points: np.ndarray) -> str:
    return points.astype(">u4").tobytes().hex()


_COLUMNS = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_text": pa.string(), "fingerprint": pa.string(),
            "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64(),
            "common_start": pa.int64()}


def _compare(batches):
    """Each document with the next of its block; a guest only serves as the next one."""
    held = None
    for batch in batches:
        rows = []
        for block, guest, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("block", "guest", "doc_id", "text"))):
            text = text or ""
            hashes = PrefixHashes(text)
            now = (block, doc_id, text, hashes, sketch(hashes), guest)
            if held and held[0] == block and not held[5]:
                rows.append(_row(held, now))
            elif held and held[0] == block:
                continue  # further guests: copies of the first one
            held = now
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(_COLUMNS.values())],
                                         list(_COLUMNS))


def _row(doc: tuple, following: tuple) -> tuple:
    _, doc_id, text, hashes, points, _ = doc
    replaced = len(text) // 4
    edited = text[:len(text) - replaced] + following[2][:replaced]
    changed = sketch(PrefixHashes(edited)) if edited != text else points
    return (doc_id, len(text), edited, fingerprint(points), fingerprint(changed), likeness(points, changed),
            likeness(points, following[4]), common_extension(hashes, 0, following[3], 0))


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every row of ``docs`` (doc_id, text, ...) and compare it with an edited text and the next document.

    The edited text has its last quarter (rounded down, in characters)
    replaced by as many first characters of the next document by ascending
    doc_id, or all it has; the last document is followed by the first.
    Returns doc_id, n_chars, edited_text, fingerprint, edited_fingerprint,
    near_edited, near_next and common_start (characters that the document and
    the next one share at their beginnings).  A missing text counts as empty;
    empty texts have an empty fingerprint and are alike.  Rows without a doc_id
    come first; rows with equal doc_id follow each other by text.

    Documents are dealt to blocks of neighbouring doc_ids; the first document
    of a block also goes to the block before, as a guest."""
    rows = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63)).cast("long")).alias("at"), "doc_id",
                       F.coalesce("text", F.lit("")).alias("text"))
    n = rows.count()
    blocks = n // DOCUMENTS_PER_BLOCK + 1
    cuts = rows.agg(F.min("at"), F.percentile_approx("at", [i / blocks for i in range(1, blocks)] or [0.0], 10 * blocks + 1000)).first()
    bounds = np.unique(np.array([cuts[0] or 0, *(cuts[1] or [])], dtype=np.int64))

    @F.pandas_udf("array<struct<block: long, guest: boolean>>")
    def blocks_of(at):
        import pandas as pd

        block = np.searchsorted(bounds, at.to_numpy(), side="right") - 1
        opens = bounds[block] == at.to_numpy()
        return pd.Series([[(b, False), ((b - 1) % len(bounds), True)] if o else [(b, False)] for b, o in zip(block.tolist(), opens)])

    dealt = (rows.withColumn("to", F.explode(blocks_of("at"))).select("to.block", "to.guest", "at", "doc_id", "text")
             .repartition("block").sortWithinPartitions("block", "guest", "at", "text"))
    schema = ", ".join(f"{c} {'string' if pa.types.is_string(t) else 'double' if pa.types.is_floating(t) else 'long'}"
                       for c, t in _COLUMNS.items())
    return dealt.mapInArrow(_compare, schema)
