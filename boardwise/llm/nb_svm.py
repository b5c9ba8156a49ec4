"""A linear classifier on hashed n-gram indicators: Naive Bayes ratios scale a support vector machine.

Each feature that a text has counts with its class log-count ratio; on these
vectors, scaled to length one, dual coordinate descent fits a linear model under the
hinge loss. A logistic curve, fitted on texts that the model has not seen, turns the
margin into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Model:
    """``ratios`` and ``weights`` by feature; a margin ``m`` means a probability of 1 / (1 + exp(-slope * m - shift))."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, features: np.ndarray) -> float:
        margin = self.margin(features)
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))

    def margin(self, features: np.ndarray) -> float:
        r = self.ratios[features]
        length = float(np.sqrt(r @ r))
        return float(r @ self.weights[features]) / length + self.weights[-1] if length else float(self.weights[-1])


def fit(rows: list[np.ndarray], labels: np.ndarray, size: int, passes: int = 12, cost: float = 1.0) -> Model:
    """Fit on the distinct feature numbers (below ``size``) of each text and its label, 0 or 1.

    With one class only, every probability is that class's share, smoothed.
    """
    labels = np.asarray(labels, np.int64)
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Model(np.zeros(size, np.float32), np.zeros(size + 1, np.float32), 1.0, float(np.log(share / (1 - share))))
    folds = np.arange(len(rows)) % 4
    margins = np.zeros(len(rows))
    for fold in range(4):
        inner = _descend([r for r, f in zip(rows, folds) if f != fold], labels[folds != fold], size, passes, cost)
        for i in np.flatnonzero(folds == fold):
            margins[i] = inner.margin(rows[i])
    model = _descend(rows, labels, size, passes, cost)
    model.slope, model.shift = _logistic(margins, labels)
    return model


def _descend(rows: list[np.ndarray], labels: np.ndarray, size: int, passes: int, cost: float) -> Model:
    present = np.ones((2, size))
    for row, label in zip(rows, labels):
        present[label, row] += 1
    ratios = (np.log(present[1] / present[1].sum()) - np.log(present[0] / present[0].sum())).astype(np.float32)
    values = []
    for row in rows:
        r = ratios[row]
        values.append(r / max(float(np.sqrt(r @ r)), 1e-9))
    signs = np.where(labels == 1, 1.0, -1.0)
    weights, bias, duals = np.zeros(size, np.float32), 0.0, np.zeros(len(rows))
    caps = np.where(labels == 1, cost * len(labels) / (2 * labels.sum()), cost * len(labels) / (2 * (1 - labels).sum()))
    order = np.random.Generator(np.random.PCG64(3))
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            row, x, y = rows[i], values[i], signs[i]
            gradient = y * (float(weights[row] @ x) + bias) - 1
            dual = min(max(duals[i] - gradient / 2, 0.0), caps[i])  # x and the bias both have length one
            if dual != duals[i]:
                step = (dual - duals[i]) * y
                weights[row] += np.float32(step) * x
                bias += step
                duals[i] = dual
    return Model(ratios, np.append(weights, np.float32(bias)), 1.0, 0.0)


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Newton's method on the two parameters of the calibration, lightly regularised."""
    x, p = np.stack([margins, np.ones_like(margins)], 1), np.zeros(2)
    for _ in range(30):
        q = 1 / (1 + np.exp(-np.clip(x @ p, -30, 30)))
        slope = x.T @ (q - labels) + 1e-2 * p
        p = p - np.linalg.solve((x * (q * (1 - q) + 1e-6)[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    return float(max(p[0], 1e-3)), float(p[1])
