"""Jaccard links inside one small set of documents, by a dual traversal of a signature tree.

Every token that at least two documents share gets its own bit, so the number
of common bits of two documents is exactly their overlap.  A node above them
holds the OR of their bitmaps and the range of their set sizes: the common
bits of two nodes bound the overlap of every pair below, and a pair of nodes
that cannot reach the threshold is dropped without looking inside.
"""

from __future__ import annotations

import numpy as np


def _bitmaps(sets: list[np.ndarray]) -> list[int]:
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    new = np.concatenate([[True], tokens[1:] != tokens[:-1]])
    alone = new & np.concatenate([new[1:], [True]])
    bit = np.cumsum(new & ~alone) - 1
    width = int(bit[-1]) + 1 if len(bit) else 0
    table = np.zeros((len(sets), width + 1), dtype=np.uint8)
    table[owner[~alone], bit[~alone]] = 1
    return [int.from_bytes(row.tobytes(), "little") for row in np.packbits(table, axis=1, bitorder="little")]


def signature_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Positions of linked pairs: 100 * overlap >= ``percent`` * union.

    Pairs that earlier links already connect are skipped, so the links are a
    spanning forest of the true link graph."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    bits = _bitmaps(sets)
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    # A node: (OR of bitmaps, smallest set, largest set, children or the document).
    level = [(bits[i], len(sets[i]), len(sets[i]), i) for i in order]
    while len(level) > 1:
        level = [(a[0] | b[0], a[1], b[2], (a, b)) for a, b in zip(level[::2], level[1::2])] + level[len(level) & ~1:]
    links: list[tuple[int, int]] = []
    stack = [(level[0], level[0])] if level else []
    while stack:
        u, v = stack.pop()
        if u is v:
            if isinstance(u[3], tuple):
                a, b = u[3]
                stack += [(a, a), (b, b), (a, b)]
            continue
        # The sets of u are no larger than those of v.
        if 100 * u[2] < percent * v[1]:
            continue
        if isinstance(u[3], int) and isinstance(v[3], int) and root(u[3]) == root(v[3]):
            continue
        overlap = (u[0] & v[0]).bit_count()
        if (100 + percent) * overlap < percent * (u[1] + v[1]):
            continue
        if isinstance(u[3], tuple) and (not isinstance(v[3], tuple) or u[2] - u[1] >= v[2] - v[1]):
            stack += [(u[3][0], v), (u[3][1], v)]
        elif isinstance(v[3], tuple):
            stack += [(u, v[3][0]), (u, v[3][1])]
        else:
            parent[root(u[3])] = root(v[3])
            links.append((u[3], v[3]))
    return links
