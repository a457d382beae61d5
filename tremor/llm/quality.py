"""Quality scores from a factorisation machine.

A text is a set of hashed words, structure statistics and its recorded length. Every
feature has a weight and a short vector; the dot product of two vectors weighs the
pair. All pairs together are half the squared sum of the vectors less the sum of
their squares, so a text is scored in time linear in its words. Fitting uses a
bounded sample of labelled documents; scoring is one pass over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm import words as W
from tremor.llm.labelled import fold, sample
from tremor.llm.tables import read

WORD_BITS = 12
RANK = 8
#: Labelled documents that fitting uses at most.
SAMPLE_ROWS = 8_000


def describe(texts: W.Texts, recorded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word buckets of all texts, each text's first one, and dense statistics."""
    found = W.words(texts)
    text_of = np.repeat(np.arange(len(texts.at) - 1), np.diff(found.at)).astype(np.uint64)
    pairs = np.sort((text_of << np.uint64(WORD_BITS)) | (found.hash >> np.uint64(64 - WORD_BITS)))
    if len(pairs):
        pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])]
    at = np.searchsorted(pairs >> np.uint64(WORD_BITS), np.arange(len(texts.at)).astype(np.uint64))
    buckets = (pairs & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)
    return buckets, at, np.column_stack([W.structure(texts, found), np.log1p(recorded)])


class Machine(NamedTuple):
    """Bias, weights and vectors of the word buckets, then of the dense statistics,
    which are centred and scaled first."""

    bias: float
    weight: np.ndarray
    vector: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def dense(self, stats: np.ndarray) -> np.ndarray:
        return np.clip((stats - self.centre) / self.scale, -4, 4)

    def score(self, buckets: np.ndarray, at: np.ndarray, stats: np.ndarray) -> np.ndarray:
        """Probability that a text is good. A word's value is one over the root of
        the text's number of distinct buckets."""
        words, x = 1 << WORD_BITS, self.dense(stats)
        value = 1 / np.sqrt(np.maximum(np.diff(at), 1))
        v, own = self.vector[buckets], self.vector[words:]
        total = np.column_stack([W.per_text(c, at) for c in v.T]) * value[:, None] + x @ own
        squares = W.per_text((v ** 2).sum(1), at) * value ** 2 + x ** 2 @ (own ** 2).sum(1)
        linear = W.per_text(self.weight[buckets], at) * value + x @ self.weight[words:]
        margin = self.bias + linear + ((total ** 2).sum(1) - squares) / 2
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_machine(buckets: list[np.ndarray], stats: np.ndarray, y: np.ndarray,
                steps: int = 500, batch: int = 256, rate: float = 0.02,
                shrink: float = 1e-4) -> Machine:
    """Adam on the logistic loss over random batches with a fixed seed."""
    rng, words = np.random.default_rng(1), 1 << WORD_BITS
    n = words + stats.shape[1]
    share = (y.sum() + 1) / (len(y) + 2)
    start = Machine(np.log(share / (1 - share)), np.zeros(n), rng.normal(0, 0.05, (n, RANK)),
                    stats.mean(0), stats.std(0) + 1e-6)
    dense, theta = start.dense(stats), np.column_stack([start.weight, start.vector])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(y), batch)
        x = np.zeros((batch, n))
        for i, r in enumerate(rows):
            x[i, buckets[r]] = 1 / np.sqrt(max(len(buckets[r]), 1))
        x[:, words:] = dense[rows]
        w, v = theta[:, 0], theta[:, 1:]
        total = x @ v
        margin = start.bias + x @ w + ((total ** 2).sum(1) - x ** 2 @ (v ** 2).sum(1)) / 2
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y[rows]) / batch
        slope = np.column_stack([x.T @ error,
                                 x.T @ (error[:, None] * total) - v * (x.T ** 2 @ error)[:, None]])
        slope += shrink * theta
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        theta = theta - rate * (first / (1 - 0.9 ** step)) / (
            np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return start._replace(weight=theta[:, 0], vector=theta[:, 1:])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality",
        usable: Column | None = None, rows: int = SAMPLE_ROWS) -> Machine:
    """Fit on at most ``rows`` labelled documents of ``docs`` (doc_id, text, n_chars).
    Without labels every text scores one half."""
    chosen = sample(docs, labels, label, usable, rows, "n_chars")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in W.slices(batch.column(0)):
                buckets, at, stats = describe(t, recorded(batch.column(1), t))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.split(buckets.astype(np.int16), at[1:-1])), pa.array(list(stats)),
                     batch.column(2)[t.first:t.last]], ["buckets", "stats", "y"])

    got = (chosen.select("text", "n_chars", label)
           .mapInArrow(gather, "buckets array<short>, stats array<double>, y int").toPandas())
    if got.empty:
        width = describe(next(W.slices(pa.array([""]))), np.zeros(1))[2].shape[1]
        n = (1 << WORD_BITS) + width
        return Machine(0.0, np.zeros(n), np.zeros((n, RANK)), np.zeros(width), np.ones(width))
    return fit_machine(list(got.buckets), np.vstack(got.stats), got.y.to_numpy(float))


def recorded(column: pa.Array, texts: W.Texts) -> np.ndarray:
    """The recorded lengths of a slice's texts; missing or negative ones count as 0."""
    values = column[texts.first:texts.last].fill_null(0).to_numpy(zero_copy_only=False)
    return np.maximum(values, 0).astype(float)


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """doc_id and ``score`` (0 to 1) of every text; a null text counts as empty."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in W.slices(batch.column(1)):
                points = machine.score(*describe(t, recorded(batch.column(2), t)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[t.first:t.last], pa.array(points)], ["doc_id", "score"])

    return docs.select("doc_id", "text", "n_chars").mapInArrow(rate, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; one fold in three is never learned from."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text", "n_chars")
    labels = read(spark, tables_dir, "labels", "doc_id", "quality")
    scored = score(docs, fit(docs, labels, usable=fold(3) != 1))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
