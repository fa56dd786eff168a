"""Sparse multinomial logistic regression, trained example by example.

Training follows the regularised leader (FTRL-proximal) with elastic-net
penalties: the absolute penalty keeps weights of rare and useless features at exactly zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

Example = tuple[np.ndarray, np.ndarray]


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LinearModel:
    """Weights by feature and class, class offsets, and the temperature that calibrates scores."""

    weights: np.ndarray
    offsets: np.ndarray
    temperature: float = 1.0

    def scores(self, examples: Sequence[Example]) -> np.ndarray:
        return np.array([self.offsets + x @ self.weights[f] for f, x in examples]).reshape(-1, len(self.offsets))

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return softmax(scores / self.temperature)


def fit(
    examples: Sequence[Example], classes: np.ndarray, n_classes: int, n_features: int, passes: int = 3,
    rate: float = 0.5, absolute: float = 0.5, squared: float = 1.0, seed: int = 7,
) -> LinearModel:
    """Fit on (features, values) pairs; features of an example are distinct.  ``absolute`` and ``squared`` are the penalties."""
    pull = np.zeros((n_features + 1, n_classes))
    squares = np.zeros((n_features + 1, n_classes))

    def weights(at) -> np.ndarray:
        z = pull[at]
        held = np.where(at == n_features, 0.0, absolute)[:, None]
        return -np.sign(z) * np.maximum(np.abs(z) - held, 0) / ((1 + np.sqrt(squares[at])) / rate + squared * (held > 0))

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            features, values = examples[i]
            at, x = np.append(features, n_features), np.append(values, 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[classes[i]] -= 1
            g = x[:, None] * error
            grown = squares[at] + g * g
            pull[at] += g - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    w = weights(np.arange(n_features + 1)).astype(np.float32)
    return LinearModel(w[:-1], w[-1].astype(float))


def calibrate(model: LinearModel, scores: np.ndarray, classes: np.ndarray) -> None:
    """Set the temperature under which ``scores`` of rows not trained on are most likely."""
    if len(classes) == 0:
        return
    choices = np.exp(np.linspace(np.log(0.05), np.log(20), 121))
    loss = [-np.log(softmax(scores / t)[np.arange(len(classes)), classes] + 1e-12).mean() for t in choices]
    model.temperature = float(choices[int(np.argmin(loss))])
