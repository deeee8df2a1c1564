"""Whitening of embeddings: uncorrelated components of variance one.

The covariance is summed from centred rows where they lie, so only one matrix of the
embedding's width reaches the driver. Its leading eigenvectors go back to the executors,
which project every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.eigen import EPS, leading_eigenpairs
from hearth.llm.tables import written
from hearth.llm.vectors import matrix, whole_vectors
from hearth.session import configure

COMPONENTS = 4
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of column x of what ``part`` makes of a batch: a flat array."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                more = part(matrix(batch.column("x")))
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)],
                                             names=["place", "value"])

    rows = (vectors.select("x").mapInArrow(totals, f"place long, value {kind}")
            .groupBy("place").agg(F.sum("value").alias("value")).toPandas())
    return rows.sort_values("place")["value"].to_numpy()


def squared_deviation(deviations: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row, null where it exceeds a long."""
    fits = np.square(deviations.astype(float)).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
    return pa.array(np.square(deviations).sum(axis=1), mask=~fits)


def whiten(rows: DataFrame, components: int = COMPONENTS, scale: int = 256) -> DataFrame:
    """Every row's leading whitened components.

    ``rows`` has vec_id and embedding. Rows without a complete embedding go (see
    ``whole_vectors``); repeated rows come back as often as they came, but the mean and
    the covariance count each distinct vector once. Components without variance are left
    out, so an empty table or one with a single distinct vector gives no rows. Returns
    vec_id, component (from 1), n (distinct vectors), deviation (squared distance from
    the mean, times n squared; null beyond a long), whitened, explained (the component's
    share of the variance) and identity_error (how far the whitened vectors' covariance
    is from the identity matrix at worst).
    """
    spark = rows.sparkSession
    vectors = written(whole_vectors(rows.select("vec_id", "embedding"), scale), "whole_vectors")
    distinct = written(vectors.select("x").distinct(), "distinct_vectors")
    n = distinct.count()
    if n < 2:
        return spark.createDataFrame([], RESULT)
    sums = summed(distinct, lambda x: x.sum(axis=0), "long")
    width = len(sums)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def products(x: np.ndarray) -> np.ndarray:
        x = centred(x)
        return (x.T @ x).ravel()

    covariance = summed(distinct, products, "double").reshape(width, width) / n
    values, axes = leading_eigenpairs((covariance + covariance.T) / 2, components)
    kept = values > width * EPS * values.max()
    values, axes = values[kept], axes[kept]
    if not len(values):
        return spark.createDataFrame([], RESULT)
    projection = (axes / np.sqrt(values)[:, None]).T

    def whitened_products(x: np.ndarray) -> np.ndarray:
        x = centred(x) @ projection
        return np.concatenate([x.sum(axis=0), (x.T @ x).ravel()])

    k = len(values)
    moments = summed(distinct, whitened_products, "double") / n
    spread = moments[k:].reshape(k, k) - np.outer(moments[:k], moments[:k])
    error = float(np.abs(spread - np.eye(k)).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch.column("x"))
                rows = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), n)),
                    squared_deviation(n * x - sums).take(pa.array(rows)),
                    pa.array((centred(x) @ projection).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(rows), error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained",
                           "identity_error"])

    return vectors.select("vec_id", "x").mapInArrow(project, RESULT)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    configure(spark)
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
