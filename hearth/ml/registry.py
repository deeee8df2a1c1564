"""Model versions kept in an ordinary table.

A version row holds the name, version, stage, producing run, registration
time, input names, scaler and layers (``weights[i][j]`` links input i to unit
j). The registry is a Parquet table (a handful of rows per name) that is only ever
appended to: a new version or a changed stage is one more row, and the newest row of
a version counts. Version numbers are never used again. Appends assume one writer per
name.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from hearth.ml.network import Network
from hearth.sources.feeds import SCHEMAS

STAGES = ("None", "Staging", "Production", "Archived")
MODEL_SCHEMA = SCHEMAS["model_versions"]
#: The stage written for a version that was deleted.
DELETED = "Deleted"
LOG_SCHEMA = T.StructType([*MODEL_SCHEMA.fields, T.StructField("logged_at", T.TimestampType())])


class ModelNotFound(LookupError):
    """No version of the name is registered in the requested stage or number."""


def network_from_row(row: Row) -> Network:
    ws = [np.asarray(layer["weights"], dtype=float) for layer in row["layers"]]
    bs = [np.asarray(layer["bias"], dtype=float) for layer in row["layers"]]
    acts = [layer["activation"] for layer in row["layers"]]
    mean = None if row["mean"] is None else np.asarray(row["mean"], dtype=float)
    scale = None if row["scale"] is None else np.asarray(row["scale"], dtype=float)
    if mean is None or scale is None:
        mean = scale = None
    return Network(tuple(row["features"]), ws, bs, acts, mean, scale)


def network_to_fields(net: Network) -> dict:
    return {
        "features": list(net.features),
        "mean": None if net.mean is None else [float(v) for v in net.mean],
        "scale": None if net.scale is None else [float(v) for v in net.scale],
        "layers": [{"weights": w.tolist(), "bias": b.tolist(), "activation": a}
                   for w, b, a in zip(net.weights, net.biases, net.activations)],
    }


def resolve(models: DataFrame, name: str, stage: str | None = None,
            version: int | None = None) -> Row:
    """The row of an exact version, or of the greatest version of ``name`` in ``stage``."""
    rows = models.where(F.col("name") == F.lit(name))
    if version is not None:
        rows = rows.where(F.col("version") == F.lit(int(version)))
    elif stage is not None:
        rows = rows.where(F.col("stage") == F.lit(stage))
    found = rows.orderBy(F.col("version").desc()).limit(1).collect()
    if not found:
        raise ModelNotFound(f"no model {name} with stage={stage} version={version}")
    return found[0]


def load_model(models: DataFrame, name: str, stage: str | None = None,
               version: int | None = None) -> tuple[Row, Network]:
    row = resolve(models, name, stage, version)
    return row, network_from_row(row)


def latest_per_stage(models: DataFrame) -> DataFrame:
    """For each name and each known stage, the greatest version there (stage matched exactly)."""
    known = models.where(F.col("stage").isin(*STAGES))
    best = known.groupBy("name", "stage").agg(
        F.max(F.struct("version", "run_id", "registered_at")).alias("b"))
    return best.select("name", "stage", F.col("b.version").alias("version"),
                       F.col("b.run_id").alias("run_id"),
                       F.col("b.registered_at").alias("registered_at"))


class ModelRegistry:
    """Model versions stored as a Parquet table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.path)
        except AnalysisException:  # the registry has no version yet
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _append(self, rows: DataFrame) -> None:
        (rows.select(*MODEL_SCHEMA.fieldNames(), F.lit(dt.datetime.now(dt.timezone.utc)).alias("logged_at"))
         .write.mode("append").parquet(self.path))

    def table(self) -> DataFrame:
        """Every version with its present stage."""
        newest = self._log().groupBy("name", "version").agg(
            F.max_by(F.struct(*MODEL_SCHEMA.fieldNames()), "logged_at").alias("row"))
        return newest.select("row.*").where(~F.col("stage").eqNullSafe(DELETED))

    def seed_from(self, versions: DataFrame) -> "ModelRegistry":
        """Start an empty registry from delivered version records (each (name, version) once)."""
        if not self.table().isEmpty():
            return self
        dedup = versions.dropDuplicates(["name", "version"])
        self._append(dedup)
        return self

    def next_version(self, name: str) -> int:
        top = self._log().where(F.col("name") == name).agg(F.max("version")).collect()[0][0]
        return int(top or 0) + 1

    def register(self, name: str, net: Network, run_id: str, stage: str = "None") -> int:
        if stage not in STAGES:
            raise ValueError(f"unknown stage {stage}")
        version = self.next_version(name)
        row = {"name": name, "version": version, "stage": stage, "run_id": run_id,
               "registered_at": dt.datetime.now(dt.timezone.utc), **network_to_fields(net)}
        self._append(self.spark.createDataFrame([row], MODEL_SCHEMA))
        return version

    def optimizer_state(self, name: str, version: int):
        """The optimizer state saved with a version, or None (delivered versions carry none)."""
        try:
            rows = (self.spark.read.parquet(self.path + "_optimizer")
                    .where((F.col("name") == name) & (F.col("version") == version)).collect())
        except AnalysisException:
            return None
        return None if not rows else np.asarray(rows[0]["state"], dtype=float)

    def save_optimizer_state(self, name: str, version: int, state) -> None:
        self.spark.createDataFrame(
            [(name, int(version), [float(v) for v in state])],
            "name string, version bigint, state array<double>").write.mode("append").parquet(
            self.path + "_optimizer")

    def promote(self, name: str, version: int) -> None:
        """Put one version into Production and archive the others there; all else stays."""
        stage = (F.when(F.col("version") == version, "Production")
                 .when(F.col("stage") == "Production", "Archived").otherwise(F.col("stage")))
        self._append(self.table().where(F.col("name") == name).withColumn("stage", stage))

    def delete(self, name: str) -> int:
        """Remove every version of ``name``; returns how many were removed."""
        ours = self.table().where(F.col("name") == name)
        removed = ours.count()
        if removed:
            self._append(ours.withColumn("stage", F.lit(DELETED)))
        return removed

    def load(self, name: str, stage: str | None = None, version: int | None = None) -> Network:
        return load_model(self.table(), name, stage, version)[1]
