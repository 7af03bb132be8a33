"""Linear text models over hashed character n-grams, shared by the classifiers.

A document's features are its character n-grams as shares of all its n-grams,
each weighted by ``weights`` (inverse document frequencies or ones). Texts are
hashed a stretch at a time, so the memory needed does not follow their length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

BITS = 16
SCALE = 60.0  # brings the shares of a few hundred n-grams near 1
STRETCH = 2**16
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)  # one per character of the longest n-gram


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all n-grams of one to three characters, by stretches of the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    for first in range(0, len(codes), STRETCH):
        part = codes[first : first + STRETCH + len(FACTORS) - 1]
        sums, found = np.zeros(len(part), np.uint32), []
        for place, factor in enumerate(FACTORS[: len(part)]):
            sums = sums[: len(part) - place] + part[place:] * factor
            grams = sums[:STRETCH]
            found.append(((grams ^ (grams >> np.uint32(15))) * FACTORS[0]) >> np.uint32(32 - BITS))
        yield np.concatenate(found)


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and the share of its n-grams in each."""
    if not text:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    buckets, counts = np.unique(np.concatenate(list(gram_buckets(text))), return_counts=True)
    return buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


class LinearModel:
    """Softmax regression whose last row of ``table`` is the bias."""

    def __init__(self, table: np.ndarray, weights: np.ndarray, temperature: float = 1.0):
        self.table, self.weights, self.temperature = table, weights, temperature

    def logits(self, buckets: np.ndarray, shares: np.ndarray) -> np.ndarray:
        return (SCALE * shares * self.weights[buckets]) @ self.table[buckets] + self.table[-1]

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        powers = np.exp((logits - logits.max(-1, keepdims=True)) / self.temperature)
        return powers / powers.sum(-1, keepdims=True)

    def scorer(self) -> Callable[[str], np.ndarray]:
        """A function from a text to its class probabilities."""
        values = self.table[:-1] * self.weights[:, None]

        def score(text: str) -> np.ndarray:
            total, count = np.zeros(values.shape[1]), 0
            for buckets in gram_buckets(text):
                total += values[buckets].sum(0)
                count += len(buckets)
            return self.probabilities(SCALE * total / max(count, 1) + self.table[-1])

        return score


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, weights: np.ndarray,
    epochs: int = 4, rate: float = 0.3, l1: float = 0.02, l2: float = 0.1,
) -> LinearModel:
    """Follow-the-regularised-leader with an elastic-net penalty.

    ``targets`` holds class probabilities, so soft labels are allowed. Rows are
    taken in a fixed shuffled order, which makes the model repeatable.
    """
    shape = (len(weights) + 1, targets.shape[1])
    pull, square = np.zeros(shape), np.zeros(shape)

    def table(at) -> np.ndarray:
        z, n = pull[at], square[at]
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            buckets, shares = rows[i]
            at = np.append(buckets, shape[0] - 1)
            values = np.append(SCALE * shares * weights[buckets], 1.0)
            current = table(at)
            logits = values @ current
            powers = np.exp(logits - logits.max())
            slope = values[:, None] * (powers / powers.sum() - targets[i])
            pull[at] += slope - (np.sqrt(square[at] + slope**2) - np.sqrt(square[at])) / rate * current
            square[at] += slope**2
    return LinearModel(table(slice(None)), weights)


def calibrate(model: LinearModel, rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray) -> LinearModel:
    """The same model with the temperature that makes its probabilities fit unseen rows best."""
    if rows:
        logits = np.array([model.logits(*row) for row in rows])

        def loss(temperature: float) -> float:
            chances = LinearModel(model.table, model.weights, temperature).probabilities(logits)
            return -(targets * np.log(chances + 1e-12)).sum()

        model.temperature = float(min(np.geomspace(0.1, 10, 81), key=loss))
    return model
