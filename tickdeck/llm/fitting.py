"""Small helpers for models trained in numpy on a bounded sample."""

from __future__ import annotations

import numpy as np


class Adam:
    """Adam steps on a list of arrays, changed in place."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.step = arrays, rate, 0
        self.means = [np.zeros_like(a) for a in arrays]
        self.squares = [np.zeros_like(a) for a in arrays]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for a, g, m, s in zip(self.arrays, gradients, self.means, self.squares):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            a -= (scale * m / (np.sqrt(s) + 1e-8)).astype(a.dtype)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1e-3,
                 steps: int = 200, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Logistic regression on dense features; returns weights and bias."""
    w, b = np.zeros(x.shape[1], np.float32), np.zeros(1, np.float32)
    weight = np.full(len(y), 1 / max(1, len(y)), np.float32) if weight is None else (weight / weight.sum()).astype(np.float32)
    adam = Adam([w, b], rate)
    for _ in range(steps):
        error = (sigmoid(x @ w + b[0]) - y).astype(np.float32) * weight
        adam.update([x.T @ error + penalty * w, np.array([error.sum()], np.float32)])
    return w, float(b[0])


def kept_aside(labels: np.ndarray, seed: int) -> np.ndarray:
    """Marks a random quarter of the rows of each label, for calibration."""
    aside = np.zeros(len(labels), bool)
    for value in np.unique(labels):
        own = np.random.default_rng(seed).permutation(np.flatnonzero(labels == value))
        aside[own[: (len(own) + 2) // 4]] = True
    return aside


def even_scale(x: np.ndarray) -> np.ndarray:
    """Factors that give frequent and rare features a similar size."""
    return 1 / (np.sqrt(np.einsum("ij,ij->j", x, x) / max(1, len(x))) * np.sqrt(x.shape[1]) + 1e-4)


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score from which calling a row positive gives the highest F1; halfway to the next lower score."""
    order = np.argsort(-scores, kind="stable")
    s, hits = scores[order], np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(s) + 1) + labels.sum())
    f1[:-1][s[:-1] == s[1:]] = -1  # equal scores are called alike
    k = int(np.argmax(f1))
    return float((s[k] + s[k + 1]) / 2 if k + 1 < len(s) else s[k] - 1e-6)
