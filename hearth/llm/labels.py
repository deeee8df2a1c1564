"""Labelled documents: the held-out fifth and bounded samples of the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str) -> Column:
    """One of five folds from the checksum of the id as text (a null id is in fold 0)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5, F.lit(0))


def is_held_out(doc_id: str) -> Column:
    """Whether a document's labels are kept for testing."""
    return fold(doc_id) == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, name: str, rows: int) -> DataFrame:
    """Text and label of about ``rows`` labelled documents that are not held out.

    All of them when there are fewer. The choice depends on the ids alone, so it
    is the same on every run; null labels and ids are left out.
    """
    usable = labels.select("doc_id", F.col(name).cast("int").alias("label")).filter(
        F.col("label").isNotNull() & ~is_held_out("doc_id"))
    share = min(1.0, rows / max(1, usable.count()))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")
