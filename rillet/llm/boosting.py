"""Gradient-boosted trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Complete trees of equal depth over binned features; ``predict`` gives log-odds."""

    edges: list[np.ndarray]
    depth: int
    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)]).astype(np.uint8)

    def predict(self, x: np.ndarray) -> np.ndarray:
        bins = self.binned(x)
        return self.start + sum((value[self._leaf(bins, at, cut)] for at, cut, value in self.trees), np.zeros(len(x)))

    def _leaf(self, bins: np.ndarray, at: np.ndarray, cut: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
        for _ in range(self.depth):
            node = 2 * node + 1 + (bins[rows, at[node]] > cut[node])
        return node - (2**self.depth - 1)


def boost(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int = 40, depth: int = 4, bins: int = 32,
          rate: float = 0.3, ridge: float = 1.0) -> BoostedTrees:
    """Fits trees to the gradient of the logistic loss, splitting on feature histograms."""
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    model = BoostedTrees([np.unique(np.quantile(x[:, j], quantiles)) for j in range(x.shape[1])], depth)
    data = model.binned(x)
    mean = np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3)
    model.start = float(np.log(mean / (1 - mean)))
    total = np.full(len(y), model.start)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, curve = weight * (y - p), weight * np.maximum(p * (1 - p), 1e-6)
        inner = 2**depth - 1
        at, cut = np.zeros(inner, np.int64), np.full(inner, 255)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            for j in range(data.shape[1]):
                key = (node - first) * bins + data[:, j]
                g = np.bincount(key, grad, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(key, curve, width * bins).reshape(width, bins).cumsum(1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + ridge) + rest_g**2 / (rest_h + ridge) - g[:, -1:]**2 / (h[:, -1:] + ridge)
                where = gain.argmax(1)
                top = gain[np.arange(width), where]
                better = top > best + 1e-9
                best = np.where(better, top, best)
                at[first:first + width][better] = j
                cut[first:first + width][better] = where[better]
            node = 2 * node + 1 + (data[np.arange(len(y)), at[node]] > cut[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, grad, 2**depth) / (np.bincount(leaf, curve, 2**depth) + ridge)
        model.trees.append((at, cut, value))
        total += value[leaf]
    return model
