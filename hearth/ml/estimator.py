"""The regressor as an MLlib Estimator and Model, for use in ``pyspark.ml`` pipelines.

``fit`` standardises the feature columns with a scaler fitted on the input
rows, trains with :func:`hearth.ml.training.fit` (rows stay on executors),
and returns a Model whose ``transform`` adds the prediction column through
the vectorised UDF.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.ml.network import Network
from hearth.ml.predict import predict_column
from hearth.ml.training import FitState, TrainConfig, fit
from hearth.operators.scaling import apply_scaler, fit_scaler


class _MLPParams(HasLabelCol, HasPredictionCol):
    featureCols = Param(Params._dummy(), "featureCols", "ordered input columns",
                        typeConverter=TypeConverters.toListString)
    keyCol = Param(Params._dummy(), "keyCol", "unique row key (sharding, shuffles)",
                   typeConverter=TypeConverters.toString)
    hidden = Param(Params._dummy(), "hidden", "hidden layer widths",
                   typeConverter=TypeConverters.toListInt)
    optimizer = Param(Params._dummy(), "optimizer", "Adam or Adadelta",
                      typeConverter=TypeConverters.toString)
    learningRate = Param(Params._dummy(), "learningRate", "optimizer learning rate",
                         typeConverter=TypeConverters.toFloat)
    epochs = Param(Params._dummy(), "epochs", "maximum epochs", typeConverter=TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "rows per mini-batch",
                      typeConverter=TypeConverters.toInt)
    patience = Param(Params._dummy(), "patience", "epochs without a lower training loss",
                     typeConverter=TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "random seed", typeConverter=TypeConverters.toInt)
    validationCol = Param(Params._dummy(), "validationCol", "boolean column of hold-out rows",
                          typeConverter=TypeConverters.toString)


class MLPRegressor(Estimator, _MLPParams):
    """Dense ReLU network with a linear output trained on MSE."""

    @keyword_only
    def __init__(self, *, featureCols=None, labelCol="label", predictionCol="prediction",
                 keyCol="id", hidden=(20, 20), optimizer="Adam", learningRate=0.001, epochs=35,
                 batchSize=32, patience=3, seed=0, validationCol=""):
        super().__init__()
        self._setDefault(labelCol="label", predictionCol="prediction", keyCol="id",
                         hidden=[20, 20], optimizer="Adam", learningRate=0.001, epochs=35,
                         batchSize=32, patience=3, seed=0, validationCol="")
        kwargs = self._input_kwargs
        if "hidden" in kwargs:
            kwargs["hidden"] = list(kwargs["hidden"])
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "MLPRegressionModel":
        features = self.getOrDefault("featureCols")
        val = self.getOrDefault("validationCol") or None
        train_rows = dataset.where(~F.col(val)) if val else dataset
        scaler = fit_scaler(train_rows, features)
        config = TrainConfig(hidden=tuple(self.getOrDefault("hidden")),
                             optimizer=self.getOrDefault("optimizer"),
                             learning_rate=self.getOrDefault("learningRate"),
                             epochs=self.getOrDefault("epochs"),
                             batch_size=self.getOrDefault("batchSize"),
                             patience=self.getOrDefault("patience"),
                             seed=self.getOrDefault("seed"))
        state = fit(dataset.sparkSession, apply_scaler(dataset, scaler), self.getOrDefault("keyCol"),
                    features, self.getLabelCol(), config, validation=val,
                    mean=scaler.mean, scale=scaler.scale)
        model = MLPRegressionModel(state)
        model._set(predictionCol=self.getPredictionCol(), labelCol=self.getLabelCol(),
                   featureCols=features)
        return model


class MLPRegressionModel(Model, _MLPParams):
    """A fitted network; ``transform`` adds the prediction column (NULL for missing inputs)."""

    def __init__(self, state: FitState | None = None):
        super().__init__()
        self.state = state

    @property
    def network(self) -> Network:
        return self.state.net

    def history(self, spark) -> DataFrame:
        """Per-epoch loss, mse, val_loss and val_mse."""
        return spark.createDataFrame(self.state.history,
                                     "epoch long, loss double, mse double, val_loss double, val_mse double")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(),
                                  predict_column(dataset.sparkSession, self.network))
