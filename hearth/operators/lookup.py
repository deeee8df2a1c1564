"""Feature lookups: attach feature-table columns to facts by primary key.

A lookup never adds or drops fact rows: a missing key gives NULL features.
The feature table must be unique on its primary key (checked when it is
published), so the left join cannot fan out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.relational import exclude
from hearth.operators.skew import hot_keys, split_left_join
from hearth.sources.catalog import table_primary_key


@dataclass(frozen=True)
class FeatureLookup:
    """Join ``feature_names`` of ``table`` where ``lookup_key`` matches its primary key.

    ``table`` is a catalog table name or a DataFrame; ``primary_key`` defaults to
    the key recorded on the catalog table.
    """

    table: str | DataFrame
    feature_names: Sequence[str]
    lookup_key: Sequence[str]
    primary_key: Sequence[str] | None = None
    # Key values holding a large share of the facts (see hearth.operators.skew).
    hot_keys: DataFrame | None = None
    # Broadcast the whole table: only for tables of a proven small size.
    broadcast: bool = False


def _resolve(spark: SparkSession, lookup: FeatureLookup) -> tuple[DataFrame, list[str]]:
    if isinstance(lookup.table, DataFrame):
        table = lookup.table
        pk = list(lookup.primary_key or lookup.lookup_key)
    else:
        table = spark.table(lookup.table)
        pk = list(lookup.primary_key or table_primary_key(spark, lookup.table))
    if len(pk) != len(lookup.lookup_key):
        raise ValueError(f"lookup key {list(lookup.lookup_key)} does not match primary key {pk}")
    unknown = [c for c in list(lookup.feature_names) + pk if c not in table.columns]
    if unknown:
        raise ValueError(f"unknown feature table columns {unknown}")
    return table, pk


def lookup_features(df: DataFrame, lookups: Sequence[FeatureLookup],
                    skew_share: float | None = None) -> DataFrame:
    """Apply ``lookups`` in order; columns are the fact columns then each lookup's features.

    ``skew_share``: keys holding more than this share of fact rows are joined by
    broadcast instead of through the shuffle (see :mod:`hearth.operators.skew`).
    """
    spark = df.sparkSession
    out = df
    for lookup in lookups:
        table, pk = _resolve(spark, lookup)
        keys = list(lookup.lookup_key)
        clash = [f for f in lookup.feature_names if f in out.columns]
        if clash:
            raise ValueError(f"feature names {clash} collide with existing columns")
        renamed = table.select(*[table[p].alias(k) for p, k in zip(pk, keys)],
                               *lookup.feature_names)
        before = out.columns
        if lookup.broadcast:
            out = out.join(F.broadcast(renamed), keys, "left")
        else:
            hot = lookup.hot_keys
            if hot is None and skew_share:
                hot = hot_keys(out, keys, skew_share)
            out = split_left_join(out, renamed, keys, hot)
        out = out.select(*before, *lookup.feature_names)
    return out


def create_training_set(df: DataFrame, lookups: Sequence[FeatureLookup], label: str | None,
                        exclude_columns: Sequence[str] = (),
                        skew_share: float | None = None) -> DataFrame:
    """Facts with looked-up features and the label last, minus ``exclude_columns``."""
    out = lookup_features(df, lookups, skew_share)
    out = exclude(out, exclude_columns)
    if label is not None:
        if label not in out.columns:
            raise ValueError(f"label {label} is not a column")
        out = out.select(*[c for c in out.columns if c != label], label)
    return out


def create_scoring_set(df: DataFrame, lookups: Sequence[FeatureLookup], label: str | None = None,
                       skew_share: float | None = None) -> DataFrame:
    """The same lookups with every key kept; the label is optional."""
    if label is not None and label not in df.columns:
        label = None
    return create_training_set(df, lookups, label, (), skew_share)
