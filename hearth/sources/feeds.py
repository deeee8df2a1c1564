"""Raw feeds with declared schemas.

Each feed is one Parquet table under a folder. Reading it with the declared
schema keeps types stable across deliveries; a delivered column whose type
differs from the declaration fails the read before any work starts (the
check only reads file footers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LAYER = T.StructType([
    T.StructField("weights", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("bias", T.ArrayType(T.DoubleType())),
    T.StructField("activation", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "houses": T.StructType([
        T.StructField("house_id", T.LongType()),
        T.StructField("med_inc", T.DoubleType()),
        T.StructField("house_age", T.DoubleType()),
        T.StructField("ave_rooms", T.DoubleType()),
        T.StructField("ave_bedrms", T.DoubleType()),
        T.StructField("population", T.DoubleType()),
        T.StructField("ave_occup", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "house_sales": T.StructType([
        T.StructField("sale_id", T.LongType()),
        T.StructField("house_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("remarks", T.StringType()),
    ]),
    "vacations": T.StructType([
        T.StructField("vacation_date", T.DateType()),
        T.StructField("is_vacation", T.BooleanType()),
        T.StructField("label", T.StringType()),
    ]),
    "runs": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("parent_run_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("eval_result", T.DoubleType()),
    ]),
    "run_history": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("mse", T.DoubleType()),
        T.StructField("val_loss", T.DoubleType()),
        T.StructField("val_mse", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
    "trials": T.StructType([
        T.StructField("trial_id", T.LongType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("dense_l1", T.DoubleType()),
        T.StructField("dense_l2", T.DoubleType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("optimizer", T.LongType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ]),
    "model_versions": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("mean", T.ArrayType(T.DoubleType())),
        T.StructField("scale", T.ArrayType(T.DoubleType())),
        T.StructField("layers", T.ArrayType(_LAYER)),
    ]),
}


class SchemaMismatch(ValueError):
    """A delivered column does not have its declared type."""


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _same_type(declared: T.DataType, found: T.DataType) -> bool:
    # Nullability and field-level metadata are not part of the contract.
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        if [f.name for f in declared.fields] != [f.name for f in found.fields]:
            return False
        return all(_same_type(a.dataType, b.dataType) for a, b in zip(declared.fields, found.fields))
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return _same_type(declared.elementType, found.elementType)
    if isinstance(declared, T.MapType) and isinstance(found, T.MapType):
        return (_same_type(declared.keyType, found.keyType)
                and _same_type(declared.valueType, found.valueType))
    return declared == found


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    by_name = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in by_name:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if not _same_type(field.dataType, by_name[field.name]):
            raise SchemaMismatch(
                f"{name}: column {field.name} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def read_feed(spark: SparkSession, folder: str, name: str, strict: bool = True) -> DataFrame:
    """Read feed ``name`` from ``folder`` with its declared schema."""
    path = feed_path(folder, name)
    declared = SCHEMAS[name]
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)
