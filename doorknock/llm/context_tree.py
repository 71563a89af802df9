"""Context-tree weighting over bytes: how well contexts of every length foretell the next byte.

A code is a byte with the bytes before it, the nearest in the lowest places (see
``byte_contexts.byte_windows``).  A byte is eight binary decisions, and every
context gives each of them a Krichevsky-Trofimov estimate from its counts.  The
weighting mixes the estimates of all lengths by how well each has coded the
corpus: a context is weighed against all longer ones that end in it.

Contexts of more than ``SHORT`` bytes with the same ``SHORT + 1`` last bytes form
a branch, which can be worked out without the rest of the tree.  The trunk below
the branches has at most 256**SHORT contexts, whatever the size of the corpus.
"""

from __future__ import annotations

import numpy as np

SHORT, LONG = 2, 5

_HALF = np.log(0.5)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series behind eight steps of the recurrence; x > 0."""
    product = np.ones_like(x)
    for i in range(8):
        product *= x + i
    z = x + 8
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z ** 3) - np.log(product)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values start, and the run of each value."""
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return np.flatnonzero(new), np.cumsum(new) - 1


def _estimates(codes: np.ndarray, counts: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted codes: the probability of each byte in its context, and the log probability of all that each context saw."""
    p, evidence = np.ones(len(codes)), np.zeros(context[-1] + 1)
    for k in range(8):
        start, node = _runs(codes >> (8 - k))
        bit = codes >> (7 - k) & 1
        ones, total = np.add.reduceat(counts * bit, start), np.add.reduceat(counts, start)
        p *= (np.where(bit, ones[node], (total - ones)[node]) + 0.5) / (total[node] + 1)
        evidence += np.bincount(context[start], _log_estimate(total - ones, ones), len(evidence))
    return p, evidence


def weigh(codes: np.ndarray, counts: np.ndarray, longest: int, shortest: int, longer: np.ndarray | None = None):
    """Weigh a part of the tree, from contexts of ``longest`` bytes down to ``shortest``.

    ``codes`` (at least one) are sorted and distinct, with contexts of ``longest``
    bytes; ``longer`` is the log weight of what lies above each context, if anything
    does.  Returns the levels for :func:`mix`, and the shortest contexts with their
    log weights."""
    levels, at = [], np.arange(len(codes))
    for length in range(longest, shortest - 1, -1):
        start, context = _runs(codes >> 8)
        p, weight = _estimates(codes, counts, context)
        share = np.ones(len(start))
        if longer is not None:
            own = _HALF + weight
            weight = np.logaddexp(own, _HALF + longer)
            share = np.exp(own - weight)
        levels.append((share[context][at], p[at], (np.add.reduceat(counts, start) > 0)[context][at]))
        contexts = codes[start] >> 8
        if length > shortest:
            codes, down = np.unique(codes & ((1 << 8 * length) - 1), return_inverse=True)
            counts, at = np.bincount(down, counts, len(codes)), down[at]
            shorter = np.unique(codes >> 8)
            longer = np.bincount(np.searchsorted(shorter, contexts & ((1 << 8 * (length - 1)) - 1)), weight, len(shorter))
    return levels, contexts, weight


def mix(levels: list, p: float = 0.0, known: bool = False) -> np.ndarray:
    """The probability of each code; ``p``: what still longer contexts say, if ``known``.

    A context that was never seen leaves the word to the next shorter one."""
    for share, own, seen in levels:
        p = np.where(known, share * own + (1 - share) * p, own)
        known = seen
    return p


def branch(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What whole branches say of each of their codes, 0 where they have not seen its context; their lowest contexts and log weights."""
    levels, contexts, weight = weigh(codes, counts, LONG, SHORT + 1)
    return np.where(levels[-1][2], mix(levels), 0.0), contexts, weight


class Trunk:
    """Probabilities under short contexts, to be completed with what the branches say."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, longer: np.ndarray):
        """``codes`` (sorted): every byte with its last ``SHORT`` bytes in any text; ``longer``: log weights of the
        branches above, which add up over the codes of a context."""
        start, context = _runs(codes >> 8)
        self.contexts = codes[start] >> 8
        seen = np.zeros(len(start) << 8)
        seen[context << 8 | codes & 255] = counts
        levels, _, _ = weigh((self.contexts[:, None] << 8 | np.arange(256)).ravel(), seen, SHORT, 0, np.bincount(context, longer))
        low = mix(levels, 0.0, True)
        self.alone, self.low = mix(levels).astype(np.float32), low.astype(np.float32)
        self.slope = (mix(levels, 1.0, True) - low)[::256].astype(np.float32)

    def log10(self, codes: np.ndarray, said: np.ndarray) -> np.ndarray:
        """log10 of the probability of each code; ``said``: see :func:`branch`."""
        row = np.searchsorted(self.contexts, codes >> 8 & ((1 << 8 * SHORT) - 1))
        at = row << 8 | codes & 255
        return np.log10(np.where(said > 0, self.low[at] + self.slope[row] * said, self.alone[at]), dtype=np.float64)
