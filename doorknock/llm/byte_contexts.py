"""Bytes of whole texts with the bytes that stand before them."""

from __future__ import annotations

import numpy as np

END = 0xFF  # stands behind every text; UTF-8 never uses it


def byte_windows(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """(codes, starts): each byte, with an END behind each text, and the ``order`` bytes before it.

    The byte is in a code's lowest eight bits, its neighbour in the next; END also stands before a text."""
    symbols = np.insert(data, offsets[1:], END)
    starts = offsets[:-1] + np.arange(len(offsets) - 1)
    ends = np.append(starts[1:], len(symbols))
    codes = symbols.astype(np.int64)
    for back in range(1, order + 1):
        before = np.full(len(symbols), END, dtype=np.int64)
        before[back:] = symbols[:-back]
        for i in range(back):
            before[(starts + i)[starts + i < ends]] = END
        codes |= before << 8 * back
    return codes, starts


def counted(codes: list[np.ndarray], weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes with the sum of their weights."""
    all_codes = np.concatenate([np.zeros(0, dtype=np.int64), *codes])
    values, at = np.unique(all_codes, return_inverse=True)
    return values, np.bincount(at, np.concatenate([np.zeros(0), *weights]), len(values)).astype(np.int64)
