"""Namespaces and tables in Spark's catalog.

Tables are written as Parquet snapshots under an explicit folder (the workspace),
so their files live in shared storage. The catalog turns to a new snapshot once it
is complete. That is a new table definition, so feature-table metadata is set again
after every write.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.sources.snapshots import write_snapshot

PRIMARY_KEY_PROP = "hearth.primary_key"
DESCRIPTION_PROP = "hearth.description"


@dataclass(frozen=True)
class Workspace:
    """Where one deployment's tables live: a root folder and three namespaces."""

    root: str
    silver: str = "ml_silver"
    features: str = "feature_store"
    gold: str = "ml_gold"

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def table_path(self, qualified: str) -> str:
        db, name = qualified.split(".", 1)
        return self.path("tables", db, name)

    def namespaces(self) -> tuple[str, str, str]:
        return (self.silver, self.features, self.gold)


def load_dataset(spark: SparkSession, path: str, features: Sequence[str], label: str) -> DataFrame:
    """Numeric features and a target from a Parquet table."""
    return spark.read.parquet(path).select(*features, label)


def create_database(spark: SparkSession, name: str, location: str | None = None,
                    if_not_exists: bool = True) -> None:
    guard = "IF NOT EXISTS " if if_not_exists else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE {guard}`{name}`{loc}")


def list_tables(spark: SparkSession, db: str) -> list[str]:
    """Names of the tables of ``db``, without temporary views."""
    return sorted(r.tableName for r in spark.sql(f"SHOW TABLES IN `{db}`").collect()
                  if not r.isTemporary)


def drop_database(spark: SparkSession, name: str, if_exists: bool = True) -> None:
    """Drop a namespace with all its tables (feature-table metadata lives on the tables)."""
    guard = "IF EXISTS " if if_exists else ""
    spark.sql(f"DROP DATABASE {guard}`{name}` CASCADE")


def save_table(df: DataFrame, name: str, path: str,
               partition_columns: Sequence[str] | None = None) -> None:
    """Create or fully replace table ``name``, whose snapshots lie at ``path``.

    The old table stays as it is until all new rows are written.
    """
    spark = df.sparkSession
    snapshot = write_snapshot(df, path, partition_columns or ())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, snapshot, "parquet")
    if partition_columns:
        spark.catalog.recoverPartitions(name)


def set_properties(spark: SparkSession, name: str, props: dict[str, str]) -> None:
    body = ", ".join(f"'{k}' = '{v.replace(chr(39), chr(39) * 2)}'" for k, v in props.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({body})")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def is_stored_below(spark: SparkSession, name: str, root: str) -> bool:
    """Whether the catalog has table ``name`` with its files in the folder ``root``."""
    if not spark.catalog.tableExists(name):
        return False
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    places = [(details.data_type if details else ""), root]
    # The catalog may write the same path with or without a scheme and with more slashes.
    place, folder = [p[p.find(":") + 1:].strip("/") for p in places]
    return place.startswith(folder + "/")


def table_primary_key(spark: SparkSession, name: str) -> list[str]:
    value = table_properties(spark, name).get(PRIMARY_KEY_PROP)
    if not value:
        raise ValueError(f"table {name} has no declared primary key")
    return value.split(",")


class PrimaryKeyViolation(ValueError):
    """Rows repeat a primary key value or leave it NULL."""


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL or occur in more than one row, with their row counts.

    The NULL group (any key column NULL) is reported whatever its size.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                  F.max(any_null).alias("_has_null"))
            .where((F.col("rows") > 1) | F.col("_has_null")).drop("_has_null"))


def create_feature_table(df: DataFrame, name: str, path: str, primary_keys: Sequence[str],
                         description: str = "",
                         partition_columns: Sequence[str] | None = None,
                         keys_checked: bool = False) -> DataFrame:
    """Check the primary key, write the table, and record key and description on it.

    Raises :class:`PrimaryKeyViolation` and writes nothing when a key repeats
    or is NULL. ``keys_checked`` skips the check for a caller that has already
    rejected such keys while computing ``df``.
    """
    spark = df.sparkSession
    if not keys_checked:
        bad = primary_key_violations(df, primary_keys).limit(5).collect()
        if bad:
            raise PrimaryKeyViolation(f"{name}: primary key {list(primary_keys)} violated by {bad}")
    save_table(df, name, path, partition_columns=partition_columns)
    set_properties(spark, name, {PRIMARY_KEY_PROP: ",".join(primary_keys),
                                 DESCRIPTION_PROP: description})
    return spark.table(name)
