"""Whitening of embedding vectors: centred, rotated to principal components, unit variance.

Entries are taken in steps of 1/64, so sums are exact. The covariance is summed in
parallel: every task adds up the products of its own centred vectors and sends one number
per pair of dimensions. The eigenvectors of that small matrix then go to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.eigen import leading
from tremor.llm.tables import read

STEP = 64
COMPONENTS = 32
#: Larger steps, of entries beyond any embedding, are held at this bound.
MOST_STEPS = 1 << 40
#: Components whose variance is below this share of the largest are rounding noise.
NO_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """Number of fitted vectors, sums of their steps per dimension, variance of each
    component and its share of all, and the projection (dimensions by components)."""

    n: int
    sums: np.ndarray
    variance: np.ndarray
    explained: np.ndarray
    projection: np.ndarray

    def apply(self, steps: np.ndarray) -> np.ndarray:
        return centred(steps, self.sums, self.n) @ self.projection


def steps_of(column: pa.Array, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of usable vectors and their entries in whole steps.

    A vector is usable if neither it nor an entry is null, and all entries are finite.
    Shorter vectors end in zeros, as wide as the longest one or ``width``.
    """
    column = column.cast(pa.list_(pa.float64()))
    sizes = np.asarray(column.value_lengths().fill_null(0))
    values = column.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), sizes)
    good = np.asarray(column.is_valid())
    good[row[~np.isfinite(values)]] = False
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    steps = np.zeros((len(column), max(width, sizes.max(initial=0))), np.int64)
    kept = good[row]
    steps[row[kept], at[kept]] = np.clip(np.floor(STEP * values[kept]), -MOST_STEPS, MOST_STEPS)
    return np.flatnonzero(good), steps[good]


def centred(steps: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    whole = sums // n
    return (steps - whole) - (sums - n * whole) / n


def deviations(steps: np.ndarray, sums: np.ndarray, n: int) -> list[int | None]:
    """Exact sums of (n * step - sum)^2 of each vector; null if beyond a long."""
    about = ((float(n) * steps - sums) ** 2).sum(1)
    if about.max(initial=0) < 2 ** 62:
        return ((n * steps - sums) ** 2).sum(1).tolist()
    exact = (sum((n * x - s) ** 2 for x, s in zip(row, sums.tolist())) for row in steps.tolist())
    return [x if x < 1 << 63 else None for x in exact]


def added(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray], width: int,
          size: int) -> np.ndarray:
    """Sum of the ``size`` x ``size`` matrices that ``products`` makes of all vectors."""
    upper = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            total += products(steps_of(batch.column(0), width)[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "value"])

    cells = (vectors.mapInArrow(add, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    out = np.zeros((size, size))
    where = cells.cell.to_numpy()
    out[upper[0][where], upper[1][where]] = cells.value
    return out + np.triu(out, 1).T


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on all usable vectors of the only column of ``vectors``.

    Components without variance are left out, since nothing scales them to one; a table
    without two different vectors has none.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = steps_of(batch.column(0))[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(-1, steps.shape[1])),
                 pa.array(np.concatenate([[len(steps)], steps.sum(0)]))], ["dim", "total"])

    found = (vectors.mapInArrow(add, "dim long, total long").groupBy("dim")
             .agg(F.sum("total").alias("total")).orderBy("dim").toPandas().total.to_numpy())
    n, sums = (int(found[0]), found[1:]) if len(found) else (0, found)
    width = len(sums)
    if not n or not width:
        return Whitening(n, sums, np.zeros(0), np.zeros(0), np.zeros((width, 0)))

    def products(steps: np.ndarray) -> np.ndarray:
        x = centred(steps, sums, n)
        return x.T @ x

    covariance = added(vectors, products, width, width) / n
    variance, directions = leading(covariance, components)
    real = variance > NO_VARIANCE * max(variance[0], 1 / n)
    variance = variance[real]
    return Whitening(n, sums, variance, variance / np.trace(covariance),
                     directions[:, real] / np.sqrt(variance))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    size = len(fitted.variance)
    if not size:
        return 0.0

    def products(steps: np.ndarray) -> np.ndarray:
        z = fitted.apply(steps)
        return z.T @ z

    found = added(vectors, products, len(fitted.sums), size) / fitted.n
    return float(np.abs(found - np.eye(size)).max())


def whiten(rows: DataFrame, fitted: Whitening, key: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """``key``, ``whitened`` (one entry per component) and ``deviation`` of usable vectors.

    ``deviation`` is the exact sum over dimensions of (n * entry - sum)^2 in steps, null
    where it exceeds a long. Unusable vectors give no row; repeated rows stay repeated.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, steps = steps_of(batch.column(1), len(fitted.sums))
            flat = fitted.apply(steps)
            ends = np.arange(len(at) + 1, dtype=np.int32) * flat.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)),
                 pa.array(deviations(steps, fitted.sums, fitted.n), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel()))],
                [key, "deviation", "whitened"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, vector).mapInArrow(
        project, f"`{key}` {kind}, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per usable embedding and principal component, from the largest down."""
    rows = read(spark, tables_dir, "embeddings", "vec_id", "embedding")
    vectors = rows.select("embedding")
    fitted = fit(vectors)
    explained = F.array(*[F.lit(float(x)) for x in fitted.explained]).cast("array<double>")
    return (whiten(rows, fitted)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"),
                    F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, "at").alias("explained"),
                    F.lit(identity_error(vectors, fitted)).alias("identity_error")))
