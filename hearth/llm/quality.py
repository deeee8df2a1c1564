"""Document quality by regularised quadratic discriminant analysis.

Each class of document (good, poor) is a normal distribution over a few
transformed text statistics. Class covariances are shrunk towards their pooled
covariance and its diagonal, and a text's score compares its Mahalanobis
distances to both classes, computed from Cholesky factors that are worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from hearth.llm.labels import is_held_out, labelled_sample
from hearth.llm.tables import documents
from hearth.llm.words import chunks, hash_words

#: At most about so many labelled documents are read to fit the two distributions.
SAMPLE_ROWS = 20_000
#: Weight of the pooled covariance in each class covariance, and of the diagonal in the pooled one.
POOLED_SHARE, DIAGONAL_SHARE = 0.2, 0.2
KEEP_SCORE = 0.3


def _bytes_of(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_MARKS = {"bars": _bytes_of("|"), "symbols": _bytes_of("#$%&*@^~=<>{}[]\\_+`"),
          "shouts": _bytes_of("!?"), "digits": _bytes_of("0123456789"),
          "capitals": _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")}


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; null and empty texts give zeros.

    Marks, digits, capitals and words repeated within four words, each as the
    square root of its rate per word, with eight words added so that the rates
    of very short texts stay near zero.
    """
    parts = []
    for first, end, data, starts in chunks(texts):
        words, text_words, _ = hash_words(data, starts)
        weight = np.diff(text_words) + 8.0
        counts = []
        for marked in _MARKS.values():
            places = np.flatnonzero(marked[data])
            counts.append(np.diff(np.searchsorted(places, starts)))
        again = np.zeros(len(words), bool)
        for back in range(1, 5):
            again[back:] |= words[back:] == words[:-back]
        counts.append(np.diff(np.searchsorted(np.flatnonzero(again), text_words)))
        parts.append(np.sqrt(np.stack(counts, axis=1) / weight[:, None]))
    return np.concatenate(parts) if parts else np.zeros((0, len(_MARKS) + 1))


@dataclass(frozen=True)
class Discriminant:
    """Two fitted normal distributions; the inverse Cholesky factors are kept ready."""

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Posterior probability of the second class for each row."""
        logs = []
        for mean, whitener, offset in zip(self.means, self.whiteners, self.offsets):
            logs.append(offset - 0.5 * (((rows - mean) @ whitener.T) ** 2).sum(axis=1))
        return 1.0 / (1.0 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_discriminant(rows: np.ndarray, classes: np.ndarray) -> Discriminant:
    """Fit both classes; a class without rows takes the pooled mean and covariance."""
    width = rows.shape[1]
    groups = [rows[classes == c] for c in (0, 1)]
    whole = rows if len(rows) else np.zeros((1, width))
    means = np.stack([g.mean(axis=0) if len(g) else whole.mean(axis=0) for g in groups])
    scatters = [(g - m).T @ (g - m) for g, m in zip(groups, means)]
    pooled = sum(scatters) / max(1, len(rows))
    pooled = ((1 - DIAGONAL_SHARE) * pooled + DIAGONAL_SHARE * np.diag(np.diag(pooled))
              + 1e-4 * np.eye(width))
    whiteners, offsets = [], []
    for group, scatter in zip(groups, scatters):
        share = POOLED_SHARE if len(group) > width else 1.0
        covariance = (1 - share) * scatter / max(1, len(group)) + share * pooled
        factor = np.linalg.cholesky(covariance)
        whiteners.append(np.linalg.inv(factor))
        prior = (len(group) + 1) / (len(rows) + 2)
        offsets.append(np.log(prior) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.stack(whiteners), np.array(offsets))


def fit_quality(docs: DataFrame, labels: DataFrame) -> Discriminant:
    """Learn from labelled documents outside the held-out fifth (a sample of SAMPLE_ROWS)."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_statistics(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.list_(pa.float64())), batch.column(1)],
                names=["statistics", "label"])

    sample = labelled_sample(docs, labels, "quality", SAMPLE_ROWS)
    table = sample.mapInArrow(measure, "statistics array<double>, label int").toArrow()
    rows = np.array(table["statistics"].to_pylist()).reshape(len(table), len(_MARKS) + 1)
    return fit_discriminant(rows, table["label"].to_numpy())


def quality_score(model: Discriminant):
    """A column function from text to the probability that the text is good."""
    @arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)))
    return score


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of the held-out fifth are never read.

    Returns doc_id, held_out, score (0 to 1, empty texts included) and predicted
    (1 from a score of KEEP_SCORE on).
    """
    docs = documents(spark, folder)
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return (docs.select("doc_id", is_held_out("doc_id").alias("held_out"),
                        quality_score(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that score at least KEEP_SCORE, with all their columns."""
    model = fit_quality(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(quality_score(model)("text") >= KEEP_SCORE)
