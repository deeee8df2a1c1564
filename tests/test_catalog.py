"""Namespaces and tables: create, write, list, read back, drop."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearth.ml.registry import ModelRegistry
from hearth.plans.housing import Feeds
from hearth.sources.catalog import (
    create_database, drop_database, list_tables, load_dataset, save_table)


def test_table_round_trip_and_drop(spark, tmp_path):
    create_database(spark, "cat_test", f"{tmp_path}/cat_test.db")
    create_database(spark, "cat_test", f"{tmp_path}/cat_test.db")  # repeatable
    df = spark.createDataFrame(pd.DataFrame({"k": [1, 2, 3], "v": [0.5, 1.5, None]}))
    save_table(df, "cat_test.t", f"{tmp_path}/t")
    save_table(df.where(F.col("k") > 1), "cat_test.t", f"{tmp_path}/t")  # full replace
    df.createOrReplaceTempView("not_listed")
    assert list_tables(spark, "cat_test") == ["t"]
    assert sorted(r.k for r in spark.table("cat_test.t").collect()) == [2, 3]
    drop_database(spark, "cat_test")
    drop_database(spark, "cat_test")  # repeatable
    assert not spark.catalog.databaseExists("cat_test")


def test_load_dataset_selects_features_and_label(spark, tmp_path):
    spark.createDataFrame([(1.0, 2.0, 3.0, "x")], "a double, b double, y double, s string") \
        .write.parquet(f"{tmp_path}/d")
    assert load_dataset(spark, f"{tmp_path}/d", ["b", "a"], "y").columns == ["b", "a", "y"]


def test_failed_replace_keeps_the_old_table_and_old_results(spark, tmp_path):
    create_database(spark, "cat_keep", f"{tmp_path}/cat_keep")
    save_table(spark.range(3), "cat_keep.t", f"{tmp_path}/t")
    before = spark.table("cat_keep.t")
    with pytest.raises(Exception, match="made to fail"):
        save_table(spark.range(9).withColumn("x", F.raise_error(F.lit("made to fail"))),
                   "cat_keep.t", f"{tmp_path}/t")
    assert spark.table("cat_keep.t").count() == 3
    save_table(spark.range(5), "cat_keep.t", f"{tmp_path}/t")
    assert spark.table("cat_keep.t").count() == 5
    drop_database(spark, "cat_keep")
    assert before.count() == 3  # a result that was handed out stays readable


def test_partitioned_table_holds_all_rows(spark, tmp_path):
    create_database(spark, "cat_parts", f"{tmp_path}/cat_parts")
    save_table(spark.range(10).withColumn("part", F.col("id") % 3), "cat_parts.t", f"{tmp_path}/t", ["part"])
    assert spark.table("cat_parts.t").where("part = 1").count() == 3
    assert spark.table("cat_parts.t").count() == 10
    drop_database(spark, "cat_parts")


def files_below(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_deleted_version_numbers_are_not_used_again(spark, sf001, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "registry")).seed_from(Feeds(spark, sf001).model_versions)
    fresh, others = registry.next_version("house_price"), registry.table().where("name != 'house_price'").count()
    assert registry.delete("house_price") == fresh - 1 and registry.delete("house_price") == 0
    assert registry.next_version("house_price") == fresh
    assert registry.table().count() == others
