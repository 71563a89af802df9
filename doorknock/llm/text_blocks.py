"""Whole texts as byte arrays: words, word hashes and shingles of many documents at once.

Arrow hands a task its texts as one byte buffer with offsets.  The functions
here work on slices of that buffer of about a megabyte (a longer text is a
slice of its own), so numpy does the work per byte and memory stays bounded.
A missing text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Separators of plain words: everything in ASCII that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])



def lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 text with A-Z and the accented capitals of Latin-1 in lower case."""
    out = LOWER[data]
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = second[(data[second] >= 0x80) & (data[second] <= 0x9E) & (data[second] != 0x97)]
    out[capital] += 32
    return out


_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 1 << 63, (2, 256), dtype=np.uint64)
_PLACE = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.ones(1, dtype=np.uint64)
        while len(table) < n:
            table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
        if n <= 2 * BLOCK_BYTES:
            _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of about ``limit`` bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE):
    """Start and end of every word and ``first``: the words of text i are first[i] .. first[i + 1]."""
    gap = np.ones(len(data) + 1, dtype=bool)
    gap[:-1] = separators[data]
    opens = ~gap[:-1]
    closes = opens.copy()
    inner = offsets[1:-1]
    before = gap[:-1].copy()
    before = np.concatenate([[True], before[:-1]]) if len(data) else before
    after = gap[1:].copy()
    inner = inner[(inner > 0) & (inner < len(data))]
    before[inner] = True
    after[inner - 1] = True
    starts = np.flatnonzero(opens & before)
    ends = np.flatnonzero(closes & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, variant: int = 0) -> np.ndarray:
    """A 64-bit hash of each span: differences of one prefix polynomial over the block.

    The two variants are independent."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    prefix = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[variant][data] * _power_table(_BASE, len(data)), out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct ``width``-word shingle hashes of every text, A-Z lower-cased.

    A text with fewer words has its whole word sequence as one shingle; one
    without words has an empty set."""
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    hashed = span_hashes(data, starts, ends)
    runs = np.zeros(max(0, len(hashed) - width + 1), dtype=np.uint64)
    for j in range(width if len(runs) else 0):
        runs += hashed[j:j + len(runs)] * _PLACE[j]
    runs = mix(runs)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            found = np.sort(runs[a:b - width + 1])
            keep = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            out.append(found[keep])
        elif b > a:
            out.append(mix((hashed[a:b] * _PLACE[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(hashed[:0])
    return out


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table per run of equal ``key`` in batches that arrive sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and held[-1].column(key)[-1].as_py() != values[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
