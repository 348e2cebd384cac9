"""A bidirectional LSTM that labels every step of a sequence, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _padded(steps: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Step numbers of the sequences ``rows``, forwards and backwards (time x sequence), and which are real."""
    lengths = starts[rows + 1] - starts[rows]
    t = np.arange(lengths.max())[:, None]
    real = t < lengths
    ahead = np.where(real, starts[rows] + t, 0)
    return ahead, np.where(real, starts[rows + 1] - 1 - t, 0), real


class SequenceLabeller:
    """Scores each step of a sequence from all steps before and after it."""

    def __init__(self, inputs: int, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {"out": rng.normal(0, 0.1, 2 * hidden), "bias": np.zeros(1)}
        for way in ("ahead", "back"):
            self.p[f"{way}_x"] = rng.normal(0, inputs ** -0.5, (inputs, 4 * hidden))
            self.p[f"{way}_h"] = rng.normal(0, hidden ** -0.5, (hidden, 4 * hidden))
            self.p[f"{way}_b"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)  # forget gates start open

    def _run(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (time x sequence x hidden) and what the backward pass needs."""
        n, size = self.hidden, x.shape[1]
        given = x @ self.p[f"{way}_x"] + self.p[f"{way}_b"]
        h, c, out, kept = np.zeros((size, n)), np.zeros((size, n)), np.empty((len(x), size, n)), []
        for t in range(len(x)):
            z = given[t] + h @ self.p[f"{way}_h"]
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n:])
            before_h, before_c = h, c
            c = gates[:, n: 2 * n] * c + gates[:, :n] * new
            h = gates[:, 2 * n:] * np.tanh(c)
            out[t] = h
            kept.append((before_h, before_c, gates, new, c))
        return out, kept

    def _learn(self, way: str, x: np.ndarray, kept: list, d_out: np.ndarray) -> dict[str, np.ndarray]:
        n = self.hidden
        d_h, d_c, dz = np.zeros_like(d_out[0]), np.zeros_like(d_out[0]), np.empty((*d_out.shape[:2], 4 * n))
        d_weights = np.zeros_like(self.p[f"{way}_h"])
        for t in range(len(x) - 1, -1, -1):
            before_h, before_c, gates, new, c = kept[t]
            put, forget, show = gates[:, :n], gates[:, n: 2 * n], gates[:, 2 * n:]
            d_h = d_h + d_out[t]
            d_c = d_c + d_h * show * (1 - np.tanh(c) ** 2)
            d_gates = np.concatenate([d_c * new, d_c * before_c, d_h * np.tanh(c)], axis=1)
            dz[t] = np.concatenate([d_gates * gates * (1 - gates), d_c * put * (1 - new ** 2)], axis=1)
            d_weights += before_h.T @ dz[t]
            d_h, d_c = dz[t] @ self.p[f"{way}_h"].T, d_c * forget
        return {f"{way}_x": np.tensordot(x, dz, ((0, 1), (0, 1))), f"{way}_h": d_weights, f"{way}_b": dz.sum(axis=(0, 1))}

    def fit(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray, epochs: int, batch: int = 32, rate: float = 0.01,
            seed: int = 7) -> None:
        """Learn 0/1 ``labels`` of all steps; sequence i is ``x[starts[i]:starts[i + 1]]``."""
        rng, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        filled = np.flatnonzero(np.diff(starts))
        for _ in range(epochs):
            order = rng.permutation(filled)
            for first in range(0, len(order), batch):
                ahead, back, real = _padded(x, starts, order[first: first + batch])
                x_ahead, x_back = x[ahead], x[back]
                h_ahead, kept_ahead = self._run("ahead", x_ahead)
                h_back, kept_back = self._run("back", x_back)
                n, total = self.hidden, real.sum()
                # Both directions meet at the same step of the sequence.
                turned = np.where(real, real.sum(axis=0) - 1 - np.arange(len(real))[:, None], 0)
                column = np.arange(real.shape[1])
                both = np.concatenate([h_ahead, h_back[turned, column]], axis=2)
                error = (_sigmoid(both @ self.p["out"] + self.p["bias"]) - labels[ahead]) * real / total
                d_both = error[:, :, None] * self.p["out"]
                d_back = np.where(real[:, :, None], d_both[turned, column, n:], 0)
                slope = {"out": np.tensordot(error, both, ((0, 1), (0, 1))), "bias": error.sum(keepdims=True)[0],
                         **self._learn("ahead", x_ahead, kept_ahead, d_both[:, :, :n]),
                         **self._learn("back", x_back, kept_back, d_back)}
                step += 1
                for k, g in slope.items():  # Adam
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.p[k] = self.p[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)

    def scores(self, x: np.ndarray, starts: np.ndarray, most_steps: int = 40_000) -> np.ndarray:
        """The probability of label 1 for every step; sequences of like length run together."""
        out = np.zeros(len(x))
        lengths = np.diff(starts)
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        while len(order):
            many = max(1, most_steps // int(lengths[order[-1]]))
            rows, order = order[-many:], order[:-many]
            ahead, back, real = _padded(x, starts, rows)
            n = self.hidden
            out[ahead[real]] += (self._run("ahead", x[ahead])[0] @ self.p["out"][:n])[real]
            out[back[real]] += (self._run("back", x[back])[0] @ self.p["out"][n:])[real]
        return _sigmoid(out + self.p["bias"])
