"""From raw documents to a training mixture, one written table per stage.

Poor and toxic documents go, then all but one of each group of near duplicates,
then documents that hold benchmark items; the last stage mixes the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.llm import decontamination, mixing, quality, simhash, toxicity
from hearth.llm.tables import documents, written

STAGES = [
    ("quality", quality.keep_good_documents),
    ("toxicity", toxicity.drop_toxic_documents),
    ("near_duplicates", simhash.drop_near_duplicates),
    ("decontamination", decontamination.drop_leaking_documents),
    ("mixing", mixing.mix_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
