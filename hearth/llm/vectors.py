"""Embeddings as exact whole-number vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """The rows whose embedding is complete, with it as whole numbers in column ``x``.

    Each component c becomes floor(scale * c). Rows whose embedding is null, empty or
    holds a null, NaN or infinite component go. Vectors shorter than the longest are
    filled up with zeros.
    """
    broken = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = rows.filter((F.size("embedding") > 0) & ~broken).withColumn(
        "x", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))).drop("embedding")
    shortest, longest = rows.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest != longest:
        rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), longest - F.size("x"))))
    return rows


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists of numbers as one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
