"""A small two-layer network in numpy, with calibrated probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class Adam:
    """Adam steps over a list of arrays, which are changed in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for w, g, m, s in zip(self.weights, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(s / (1 - 0.999**self.steps)) + 1e-8)


@dataclass
class TwoLayerNetwork:
    """Standardised inputs, one tanh layer and a softmax layer at a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return softmax(self.logits(x) / self.temperature)


def train(x: np.ndarray, y: np.ndarray, classes: int, hidden: int = 32, epochs: int = 60, rate: float = 3e-3,
          decay: float = 1e-3, seed: int = 7) -> TwoLayerNetwork:
    """Fit the network to rows `x` of classes `y`. Every fifth row is kept from
    the fit; on those the temperature is chosen that makes them likeliest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    kept, used = (order[::5], np.delete(order, np.s_[::5])) if len(x) >= 50 else (order, order)
    weights = [rng.normal(0, x.shape[1]**-0.5, (x.shape[1], hidden)), np.zeros(hidden),
               rng.normal(0, hidden**-0.5, (hidden, classes)), np.zeros(classes)]
    net = TwoLayerNetwork(x[used].mean(axis=0), x[used].std(axis=0) + 1e-6, weights)
    scaled, wanted, adam = (x - net.centre) / net.scale, np.eye(classes)[y], Adam(weights, rate)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // 64)):
            w1, b1, w2, b2 = weights
            h = np.tanh(scaled[rows] @ w1 + b1)
            d2 = (softmax(h @ w2 + b2) - wanted[rows]) / len(rows)
            d1 = d2 @ w2.T * (1 - h * h)
            adam.step([scaled[rows].T @ d1 + decay * w1, d1.sum(axis=0), h.T @ d2 + decay * w2, d2.sum(axis=0)])
    logits = net.logits(x[kept])

    def surprise(t: float) -> float:
        return -np.log(softmax(logits / t)[np.arange(len(kept)), y[kept]] + 1e-12).mean()

    net.temperature = float(min(np.geomspace(0.25, 8, 41), key=surprise))
    return net
