"""A hashed maximum-entropy language model with nested word classes.

The commonest words have codes of four hexadecimal digits, by falling count; one more code
stands for all other words. A token's probability is the product over its digits of a
softmax over sixteen choices, given the digits before. Every softmax adds, to the choices'
logarithmic shares, weights for three features of the text before the token: the last
word, the last two words, and the word before the last alone. Feature and leading digits
are hashed to one row of sixteen weights. With all weights at zero the model is the
smoothed word frequency.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DIGITS, BASE = 4, 16
#: The code of every word that has none of its own.
REST = BASE ** DIGITS - 1
ROW_BITS = 17
#: Added to each word's count; also the count of a word never seen.
SMOOTH = 0.1
#: Tokens per piece when scoring.
PIECE = 1 << 13
#: Tokens per gradient step: at least, at most, and the steps that a short table is cut into.
LEAST, MOST, STEPS = 1 << 9, 1 << 16, 256
RATE = 1.0
#: Squared slope that every row starts with, so that rare features move little.
CAUTION = 10.0
START = np.uint64(1)
SPREAD, SALT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC4CEB9FE1A85EC53)
CHOICES = np.arange(BASE)
ONES = np.ones(BASE, np.float32)


def features(tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the three features of each token; ``at``: each text's first token."""
    starts = at[:-1][np.diff(at) > 0]
    last, before = np.full((2, len(tokens)), START)
    last[1:] = tokens[:-1]
    last[starts] = START
    before[1:] = last[:-1]
    before[starts] = START
    return np.stack([last * SPREAD, (last * SPREAD ^ before) * SPREAD, before + SPREAD])


class Model(NamedTuple):
    """``prior``: logarithmic shares, one row per leading digits; ``weight``: hashed rows."""

    prior: np.ndarray
    weight: np.ndarray

    def choose(self, found: np.ndarray, codes: np.ndarray, digit: int
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Rows of the features, the choices' weights, their sums, and the choice made."""
        node = (BASE ** digit - 1) // (BASE - 1) + (codes >> 4 * (DIGITS - digit))
        salted = found + (node.astype(np.uint64) + START) * SALT
        salted ^= salted >> np.uint64(32)
        rows = (salted * SPREAD >> np.uint64(64 - ROW_BITS)).astype(np.int64)
        p = self.prior.take(node, 0)
        for r in rows:
            p += self.weight.take(r, 0)
        np.exp(np.minimum(p, 60, out=p), out=p)
        return rows, p, p @ ONES, codes >> 4 * (DIGITS - 1 - digit) & BASE - 1

    def log10(self, found: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Logarithmic probability of each token's code."""
        out = np.zeros(len(codes))
        for i in range(0, len(codes), PIECE):
            part = slice(i, i + PIECE)
            for digit in range(DIGITS):
                _, p, total, choice = self.choose(found[:, part], codes[part], digit)
                share = p[np.arange(len(choice)), choice] / total
                out[part] += np.log10(np.maximum(share, 1e-30))
        return out


def untrained(counts: np.ndarray, rest: float) -> Model:
    """The model of word counts alone; ``rest`` is the smoothed count of uncoded words."""
    mass = np.zeros(REST + 1)
    mass[:len(counts)] = counts + SMOOTH
    mass[REST] = rest
    levels = [mass.reshape(-1, BASE)]
    while len(levels[0]) > 1:
        levels.insert(0, levels[0].sum(1).reshape(-1, BASE))
    mass = np.concatenate(levels)
    share = mass / np.maximum(mass.sum(1, keepdims=True), 1e-30)
    prior = np.log(np.maximum(share, 1e-20)).astype(np.float32)
    return Model(prior, np.zeros((1 << ROW_BITS, BASE), np.float32))


class Trainer:
    """Gradient steps on one task's texts, from shared weights.

    Every token trains all digits of its code.
    """

    def __init__(self, model: Model, tokens: int):
        """``tokens``: about how many the whole table holds."""
        self.batch = min(max(tokens // STEPS, LEAST), MOST)
        self.model = model._replace(weight=model.weight.copy())
        self.slopes = np.full(len(model.weight), CAUTION, np.float32)
        self.seen = np.zeros(len(model.weight), np.int64)
        self.batches = 0

    def learn(self, found: np.ndarray, codes: np.ndarray) -> None:
        for i in range(0, len(codes), self.batch):
            part = slice(i, i + self.batch)
            self.batches += 1
            for digit in range(DIGITS):
                rows, p, total, choice = self.model.choose(found[:, part], codes[part], digit)
                p /= total[:, None]
                p[np.arange(len(choice)), choice] -= 1
                for r in rows:
                    self.step(r, p)

    def step(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Move each row of weights against the sum of its tokens' slopes."""
        # Row and position in one number: a plain sort is several times faster than argsort.
        keys = np.sort(rows * MOST + np.arange(len(rows)))
        rows, at = keys // MOST, keys % MOST
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        rows, slope = rows[first], np.add.reduceat(slopes.take(at, 0), first, 0)
        self.seen[rows] += np.diff(first, append=len(at))
        self.slopes[rows] += slope ** 2 @ ONES
        self.model.weight[rows] -= RATE * slope / np.sqrt(self.slopes[rows])[:, None]
