"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearth.session import configure, new_run_folder


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once and read it back.

    Later steps then start from files that every executor can read, whatever
    executors are lost, and the planner knows the table's real size, so it
    broadcasts only what it has measured to be small.
    """
    spark = frame.sparkSession
    path = new_run_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def documents(spark, folder: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    configure(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")
