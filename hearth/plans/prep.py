"""Preparing the training set for a model: splits, scaling, input vectors, a linear baseline."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.scaling import apply_scaler as scale_columns
from hearth.operators.scaling import assemble_features, fit_scaler as fit_columns, scaler_stats
from hearth.operators.splits import train_test_split as split_rows
from hearth.operators.splits import validation_split as validation_rows
from hearth.plans import sql as ref
from hearth.plans.features import training_set
from hearth.plans.housing import LABEL, MODEL_FEATURES, Feeds

TEST_SEED = 42
VALIDATION_SEED = 43


def _checkpointed_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The training set written once to the checkpoint folder, so that the
    passes of a split read it instead of recomputing the joins."""
    return training_set(spark, Feeds(spark, folder)).checkpoint(eager=True)


def train_test_split(spark: SparkSession, folder: str, test_size: float = 0.2,
                     seed: int = TEST_SEED) -> DataFrame:
    """'test' for exactly ceil(test_size * n) training-set rows, chosen by seed; else 'train'."""
    rows = _checkpointed_training_set(spark, folder)
    return split_rows(rows.select("sale_id"), "sale_id", test_size, seed)


def validation_split(spark: SparkSession, folder: str, fraction: float = 0.2,
                     seed: int = VALIDATION_SEED, test_seed: int = TEST_SEED) -> DataFrame:
    """Of the rows the test split marks 'train', exactly floor((1 - fraction) m) are 'fit'."""
    rows = _checkpointed_training_set(spark, folder)
    split = split_rows(rows.select("sale_id"), "sale_id", 0.2, test_seed)
    train = split.where(F.col("split") == "train").select("sale_id").checkpoint(eager=True)
    return validation_rows(train, "sale_id", fraction, seed)


def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation (1 when 0) of each model feature over the training rows."""
    return scaler_stats(training_set(spark, Feeds(spark, folder)), MODEL_FEATURES)


FIT_SCALER_SQL = "WITH " + ref.TRAINING_ROWS + ",\n" + """
long AS (
  SELECT 0 AS position, 'med_inc' AS feature, med_inc::DOUBLE AS v FROM training_rows UNION ALL
  SELECT 1, 'ave_rooms', ave_rooms::DOUBLE FROM training_rows UNION ALL
  SELECT 2, 'ave_bedrms', ave_bedrms::DOUBLE FROM training_rows UNION ALL
  SELECT 3, 'population', population::DOUBLE FROM training_rows UNION ALL
  SELECT 4, 'ave_occup', ave_occup::DOUBLE FROM training_rows UNION ALL
  SELECT 5, 'month', month::DOUBLE FROM training_rows UNION ALL
  SELECT 6, 'day_of_year', day_of_year::DOUBLE FROM training_rows)
SELECT CAST(position AS BIGINT) AS position, feature, count(v) AS n, avg(v) AS mean,
       CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale
FROM long GROUP BY position, feature"""


def apply_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """The training set with each feature standardised by the scaler fitted on it."""
    rows = training_set(spark, Feeds(spark, folder))
    scaler = fit_columns(rows, MODEL_FEATURES)
    return scale_columns(rows, scaler).select("sale_id", *MODEL_FEATURES, LABEL)


def assemble_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The seven features of each training row packed in order into one array<double>."""
    rows = training_set(spark, Feeds(spark, folder))
    return assemble_features(rows, MODEL_FEATURES).select("sale_id", "features", LABEL)


ASSEMBLE_FEATURE_VECTORS_SQL = "WITH " + ref.TRAINING_ROWS + """
SELECT sale_id, [med_inc, ave_rooms, ave_bedrms, population, ave_occup, month::DOUBLE,
                 day_of_year::DOUBLE] AS features, price
FROM training_rows"""


def complete_rows(df: DataFrame, columns) -> DataFrame:
    """Rows whose listed columns are all present and not NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.where(cond)


def linear_baseline_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinary least squares of price on the seven features plus an intercept.

    Uses MLlib's normal-equation solver: one distributed pass accumulates the
    Gram matrix, and the 8 x 8 system is solved on the driver.
    """
    rows = complete_rows(training_set(spark, Feeds(spark, folder)), [*MODEL_FEATURES, LABEL])
    vec = VectorAssembler(inputCols=[*MODEL_FEATURES], outputCol="_x").transform(
        rows.select(*[F.col(c).cast("double") for c in MODEL_FEATURES], LABEL))
    model = LinearRegression(featuresCol="_x", labelCol=LABEL, solver="normal", regParam=0.0,
                             elasticNetParam=0.0, standardization=False).fit(vec)
    mse = model.evaluate(vec).meanSquaredError
    terms = [("intercept", float(model.intercept))]
    terms += [(c, float(w)) for c, w in zip(MODEL_FEATURES, model.coefficients.toArray())]
    terms.append(("mse", float(mse)))
    return spark.createDataFrame(terms, "term string, coefficient double")


APPLY_SCALER_SQL = "WITH " + ref.TRAINING_ROWS + ",\nstats AS (SELECT " + ", ".join(
    f"avg({c}::DOUBLE) AS m_{c}, CASE WHEN stddev_pop({c}::DOUBLE) = 0 THEN 1.0 "
    f"ELSE stddev_pop({c}::DOUBLE) END AS s_{c}" for c in MODEL_FEATURES) + """ FROM training_rows)
SELECT sale_id, """ + ", ".join(
    f"({c}::DOUBLE - (SELECT m_{c} FROM stats)) / (SELECT s_{c} FROM stats) AS {c}"
    for c in MODEL_FEATURES) + """, price
FROM training_rows"""
