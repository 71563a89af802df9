"""A character tagger: a bidirectional LSTM under a conditional random field, in numpy.

Windows of equal length are processed together, one step of the recurrence for
all of them at a time.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Scores tags for every character of windows of character classes."""

    def __init__(self, classes: int, tags: int, seed: int = 3):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
        self.tags = tags
        # One input row per character class, recurrent weights and bias for each direction.
        self.weights = {"x0": draw(classes, 4 * HIDDEN), "h0": draw(HIDDEN, 4 * HIDDEN),
                        "x1": draw(classes, 4 * HIDDEN), "h1": draw(HIDDEN, 4 * HIDDEN),
                        "out": draw(2 * HIDDEN, tags), "bias": np.zeros(tags, np.float32),
                        "next": (2 * np.eye(tags) - 1).astype(np.float32)}

    def _pass(self, side: int, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        n, length = windows.shape
        hidden = np.zeros((length, n, HIDDEN), np.float32)
        h = c = np.zeros((n, HIDDEN), np.float32)
        for t in range(length) if side == 0 else range(length - 1, -1, -1):
            z = self.weights[f"x{side}"][windows[:, t]] + h @ self.weights[f"h{side}"]
            gates = _sigmoid(z[:, :3 * HIDDEN])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            g = np.tanh(z[:, 3 * HIDDEN:])
            before, c = c, f * c + i * g
            last, h = h, o * np.tanh(c)
            hidden[t] = h
            if keep is not None:
                keep.append((t, gates, g, before, c, last))
        return hidden

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Tag scores, steps x windows x tags."""
        return np.concatenate([self._pass(0, windows), self._pass(1, windows)], axis=2) @ self.weights["out"] + self.weights["bias"]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window."""
        scores = self.scores(windows)
        best, back = scores[0], []
        for step in scores[1:]:
            ways = best[:, :, None] + self.weights["next"]
            back.append(ways.argmax(1).astype(np.int8))
            best = ways.max(1) + step
        tag = best.argmax(1)
        out = [tag]
        for ways in reversed(back):
            tag = ways[np.arange(len(tag)), tag]
            out.append(tag)
        return np.stack(out[::-1], axis=1)

    def gradient(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the tag sequences."""
        w, (n, length) = self.weights, windows.shape
        kept: list[list] = [[], []]
        hidden = np.concatenate([self._pass(s, windows, kept[s]) for s in (0, 1)], axis=2)
        scores = hidden @ w["out"] + w["bias"]
        forward, backward = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, length):
            forward.append(_logsumexp(forward[-1][:, :, None] + w["next"], 1) + scores[t])
        for t in range(length - 1, 0, -1):
            backward.append(_logsumexp(w["next"] + (scores[t] + backward[-1])[:, None, :], 2))
        backward.reverse()
        total = _logsumexp(forward[-1], 1)
        found = {k: np.zeros_like(v) for k, v in w.items()}
        delta = np.exp(np.stack(forward) + np.stack(backward) - total[:, None])
        for t in range(length):
            delta[t, np.arange(n), tags[:, t]] -= 1
            if t:
                pair = forward[t - 1][:, :, None] + w["next"] + (scores[t] + backward[t])[:, None, :] - total[:, None, None]
                found["next"] += np.exp(pair).sum(0)
                np.add.at(found["next"], (tags[:, t - 1], tags[:, t]), -1)
        found["out"] = np.einsum("tnh,tnk->hk", hidden, delta)
        found["bias"] = delta.sum((0, 1))
        above = delta @ w["out"].T
        for side in (0, 1):
            dh = dc = np.zeros((n, HIDDEN), np.float32)
            for t, gates, g, before, c, last in reversed(kept[side]):
                i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
                dh = dh + above[t][:, side * HIDDEN:(side + 1) * HIDDEN]
                tanh = np.tanh(c)
                dc = dc + dh * o * (1 - tanh ** 2)
                dz = np.concatenate([np.concatenate([dc * g, dc * before, dh * tanh], 1) * gates * (1 - gates), dc * i * (1 - g ** 2)], 1)
                np.add.at(found[f"x{side}"], windows[:, t], dz)
                found[f"h{side}"] += last.T @ dz
                dh, dc = dz @ w[f"h{side}"].T, dc * f
        return {k: v / n for k, v in found.items()}

    def train(self, windows: np.ndarray, tags: np.ndarray, steps: int, batch: int = 128, rate: float = 0.02) -> None:
        """Adam on random batches."""
        random = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = random.integers(0, len(windows), batch)
            for k, g in self.gradient(windows[pick], tags[pick]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                move = (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
                self.weights[k] = (self.weights[k] - rate * (1 - step / (steps + 1)) * move).astype(np.float32)
