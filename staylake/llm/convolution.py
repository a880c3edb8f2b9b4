"""A small convolutional network over bytes, in numpy.

Bytes become learned vectors, filters of several widths slide over them, each filter
keeps its highest answer in the window, and a softmax layer weighs those answers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SLICE = 256


@dataclass
class ByteNetwork:
    """The trained arrays; ``filters`` has one matrix per filter width."""

    letters: np.ndarray
    filters: list[np.ndarray]
    out: np.ndarray

    @classmethod
    def fit(cls, codes: np.ndarray, labels: np.ndarray, weights: np.ndarray, widths: tuple[int, ...],
            filters: int = 16, size: int = 8, epochs: int = 10, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
        """Train with Adam on windows of bytes (one row each) with class numbers and weights.

        The same input gives the same network.
        """
        rng = np.random.default_rng(seed)
        start = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        net = cls(rng.normal(0, 0.5, (256, size)).astype(np.float32), [start(w * size, filters) for w in widths],
                  start(filters * len(widths) + 1, int(labels.max()) + 1))
        values = [net.letters, *net.filters, net.out]
        means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for epoch in range(epochs):
            pace = rate * (1 - epoch / epochs)
            for rows in np.array_split(rng.permutation(len(codes)), len(codes) // 64 + 1):
                step += 1
                for value, mean, square, slope in zip(
                        values, means, squares, net._slopes(codes[rows], labels[rows], weights[rows]), strict=True):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope * slope - square)
                    value -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        return net

    def _views(self, codes: np.ndarray, filters: np.ndarray) -> np.ndarray:
        """What each filter position sees: windows x positions x (width * vector size)."""
        size = self.letters.shape[1]
        flat = self.letters[codes].reshape(len(codes), -1)
        return np.lib.stride_tricks.sliding_window_view(flat, len(filters), axis=1)[:, ::size]

    def _slopes(self, codes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        rows, size = np.arange(len(codes))[:, None], self.letters.shape[1]
        seen = [self._views(codes, f) for f in self.filters]
        maps = [v @ f for v, f in zip(seen, self.filters, strict=True)]
        tops = [m.argmax(axis=1) for m in maps]
        pooled = np.concatenate([np.maximum(m.max(axis=1), 0) for m in maps] + [np.ones((len(codes), 1))], axis=1)
        error = _softmax(pooled @ self.out)
        error[np.arange(len(codes)), labels] -= 1
        error *= (weights / len(codes))[:, None]
        back = (error @ self.out.T * (pooled > 0))[:, :-1]
        to_letters, to_filters = np.zeros_like(self.letters), []
        for part, view, top, filters in zip(np.split(back, len(seen), axis=1), seen, tops, self.filters, strict=True):
            to_filters.append(np.einsum("nf,nfk->kf", part, view[rows, top]))
            places = codes[rows[:, :, None], top[:, :, None] + np.arange(len(filters) // size)]
            np.add.at(to_letters, places, (part[:, :, None] * filters.T).reshape(*places.shape, size))
        return [to_letters, *to_filters, pooled.T @ error]

    def log_odds(self, codes: np.ndarray) -> np.ndarray:
        """The softmax input of each window, a column per class."""
        out = np.empty((len(codes), self.out.shape[1]), dtype=np.float32)
        for at in range(0, len(codes), SLICE):
            part = codes[at:at + SLICE]
            best = [np.maximum((self._views(part, f) @ f).max(axis=1), 0) for f in self.filters]
            out[at:at + SLICE] = np.concatenate(best, axis=1) @ self.out[:-1] + self.out[-1]
        return out

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return _softmax(self.log_odds(codes))


def _softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)
