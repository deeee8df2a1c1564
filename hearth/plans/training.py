"""Training, tuning and registering the price networks, and managing their records."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.hashing import row_hash
from hearth.ml.epochs import EpochStore
from hearth.ml.network import Network
from hearth.ml.predict import predict_column
from hearth.ml.registry import ModelRegistry, load_model
from hearth.ml.results import TRIALS_SCHEMA, ResultStore, new_run_id, now
from hearth.ml.search import sample_space, tpe_propose, trials_from
from hearth.ml.training import FitState, ShardedData, TrainConfig, fit, new_state, prepare_shards, run_wave
from hearth.operators.keys import add_surrogate_key
from hearth.operators.scaling import Scaler, apply_scaler, fit_scaler
from hearth.operators.splits import fit_count, flag_smallest, holdout_count, smallest_k
from hearth.plans.features import open_workspace, training_set
from hearth.plans.housing import (
    LABEL, MODEL_FEATURES, MODEL_NAME, RAW_FEATURES, RAW_MODEL_NAME, Feeds, current_houses,
    valid_current_sales)
from hearth.plans.prep import TEST_SEED, VALIDATION_SEED, complete_rows
from hearth.plans.reports import with_house
from hearth.plans.trials import best_trials, trial_leaderboard
from hearth.sources.catalog import Workspace, drop_database, list_tables
from hearth.sources.snapshots import remove_written_snapshots

EXPERIMENT = "/hearth/house_price"
KEY = "sale_id"


@dataclass
class Prepared:
    """Complete rows split into fit, validation and test parts, with the training scaler."""

    rows: DataFrame          # key, raw features, label, split, _val
    features: tuple[str, ...]
    scaler: Scaler

    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")

def prepare(rows: DataFrame, features: Sequence[str], test_size: float = 0.2,
            validation: float = 0.2, seed: int = TEST_SEED,
            val_seed: int = VALIDATION_SEED) -> Prepared:
    """Drop incomplete rows, hold out exactly ceil(test_size n) test rows and, of the
    rest, all but floor((1 - validation) m) as validation; fit the scaler on the
    training (fit + validation) rows."""
    features = tuple(features)
    complete = complete_rows(rows.select(KEY, *features, LABEL), [*features, LABEL])
    complete = complete.checkpoint(eager=True)
    n = complete.count()
    tested = flag_smallest(complete, KEY, holdout_count(n, test_size), seed, "test_split", "_test")
    tested = tested.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_test")
    m = n - holdout_count(n, test_size)
    in_training = F.col("split") == "train"
    scored = tested.withColumns({"_s": row_hash(val_seed, "validation_split", KEY), "_k": F.col(KEY)})
    held_out = smallest_k(scored.where(in_training), m - fit_count(m, validation))
    prepared = scored.withColumn("_val", in_training & held_out).drop("_s", "_k").checkpoint(eager=True)
    scaler = fit_scaler(prepared.where(F.col("split") == "train"), features)
    return Prepared(prepared, features, scaler)


def test_predictions(spark: SparkSession, prepared: Prepared, net: Network) -> DataFrame:
    """sale_id, observed, predicted and residual for the test rows (raw inputs, model scaler)."""
    return prepared.test().select(
        KEY, F.col(LABEL).alias("observed"),
        predict_column(spark, net, list(prepared.features)).alias("predicted")).withColumn(
        "residual", F.col("observed") - F.col("predicted"))


def mse_of(predictions: DataFrame) -> float:
    return predictions.agg(F.avg(F.col("residual") ** 2)).collect()[0][0]


def run_fit(spark: SparkSession, prepared: Prepared, config: TrainConfig,
            initial: Network | None = None, initial_opt: np.ndarray | None = None,
            use_model_scaler: bool = False, state_path: str | None = None,
            on_epoch_end: Callable[[int, FitState], None] | None = None) -> FitState:
    """Fit on the prepared training rows, optionally snapshotting every epoch to ``state_path``."""
    scaler = prepared.scaler
    if use_model_scaler and initial is not None and initial.mean is not None:
        scaler = Scaler(prepared.features, tuple(initial.mean), tuple(initial.scale))
    state = new_state(config, prepared.features, scaler.mean, scaler.scale, initial, initial_opt)
    store = EpochStore(spark, state_path) if state_path else None
    if store is not None:
        state = store.restore(state)

    def after_epoch(trial: int, st: FitState) -> None:
        if store is not None:
            store.save(st)
        if on_epoch_end is not None:
            on_epoch_end(trial, st)

    scaled = apply_scaler(prepared.train(), scaler)
    hook = after_epoch if (store is not None or on_epoch_end is not None) else None
    return fit(spark, scaled, KEY, prepared.features, LABEL, config, validation="_val",
               state=state, on_epoch_end=hook)


def save_checkpoint(spark: SparkSession, ws: Workspace, run_id: str, state: FitState) -> str:
    """Write the best-validation weights of a fit as a one-version registry table."""
    path = ws.path("checkpoints", run_id)
    ModelRegistry(spark, path).register("checkpoint", state.best_net, run_id)
    return path


@dataclass
class Stores:
    ws: Workspace
    results: ResultStore
    registry: ModelRegistry


def open_stores(spark: SparkSession, job: str, feeds: Feeds, seed_runs: bool = False,
                workspace: str | None = None) -> Stores:
    """A workspace with a result store and a registry that starts from the delivered versions."""
    ws = open_workspace(spark, job, workspace)
    results = ResultStore(spark, ws.path("results"))
    if seed_runs:
        results.import_runs(feeds.runs, feeds.run_history)
    registry = ModelRegistry(spark, ws.path("registry")).seed_from(feeds.model_versions)
    return Stores(ws, results, registry)


def fit_params(config: TrainConfig, **extra) -> dict[str, str]:
    return {"epochs": str(config.epochs), "optimizer": config.optimizer,
            "learning_rate": str(config.learning_rate), "dense_l1": str(config.hidden[0]),
            "dense_l2": str(config.hidden[1]), "batch_size": str(config.batch_size),
            "patience": str(config.patience), "seed": str(config.seed), **extra}


def train_and_log(spark: SparkSession, stores: Stores, prepared: Prepared, config: TrainConfig,
                  name: str, experiment: str = EXPERIMENT, parent_run_id: str | None = None,
                  initial: Network | None = None, initial_opt: np.ndarray | None = None,
                  use_model_scaler: bool = False, state_path: str | None = None,
                  on_epoch_end=None, params: dict | None = None) -> tuple[str, int, DataFrame, FitState]:
    """Fit, checkpoint the best-validation weights, evaluate on the test rows, log and register."""
    run_id = new_run_id()
    state = run_fit(spark, prepared, config, initial, initial_opt, use_model_scaler,
                    state_path, on_epoch_end)
    save_checkpoint(spark, stores.ws, run_id, state)
    preds = test_predictions(spark, prepared, state.net).checkpoint(eager=True)
    test_mse = mse_of(preds)
    stores.results.log_run(experiment, fit_params(config, **(params or {})), state.history,
                           test_mse, preds, parent_run_id, run_id=run_id)
    version = stores.registry.register(name, state.net, run_id)
    stores.registry.save_optimizer_state(name, version, state.opt.state())
    return run_id, version, preds, state


def price_training_rows(spark: SparkSession, feeds: Feeds) -> DataFrame:
    return training_set(spark, feeds)


def raw_feature_rows(feeds: Feeds) -> DataFrame:
    """Valid current sales (any date) with the eight raw measures of their current house."""
    houses = current_houses(feeds.houses, RAW_FEATURES).drop("updated_at")
    sales = valid_current_sales(feeds.house_sales).select(KEY, "house_id", LABEL)
    joined = with_house(sales, houses, feeds.hot_houses(), inner=True)
    return joined.select(KEY, *RAW_FEATURES, LABEL)


def train_price_model(spark: SparkSession, folder: str, config: TrainConfig = TrainConfig(),
                      state_path: str | None = None, on_epoch_end=None,
                      workspace: str | None = None) -> DataFrame:
    """Split, scale, fit the 20-20-1 network with early stopping, evaluate, log and register.

    Returns the test rows with observed and predicted price and the residual.
    """
    feeds = Feeds(spark, folder)
    stores = open_stores(spark, "train_price_model", feeds, workspace=workspace)
    prepared = prepare(price_training_rows(spark, feeds), MODEL_FEATURES)
    _, _, preds, _ = train_and_log(spark, stores, prepared, config, MODEL_NAME,
                                   state_path=state_path, on_epoch_end=on_epoch_end)
    return preds


def train_raw_features_model(spark: SparkSession, folder: str,
                             config: TrainConfig = TrainConfig()) -> DataFrame:
    """The stand-alone regressor on eight raw measures; registered as the raw-feature model."""
    feeds = Feeds(spark, folder)
    stores = open_stores(spark, "train_raw_features_model", feeds)
    prepared = prepare(raw_feature_rows(feeds), RAW_FEATURES)
    _, _, preds, _ = train_and_log(spark, stores, prepared, config, RAW_MODEL_NAME)
    return preds


def continue_training_run(spark: SparkSession, folder: str, version: int = 6,
                          name: str = MODEL_NAME, epochs: int = 35,
                          workspace: str | None = None) -> DataFrame:
    """Continue a stored model twice, on all training rows; returns the last one's test predictions.

    The first fit starts from ``version``, with its optimizer state when one is stored. Its
    result is registered and loaded again for the second fit. The stored scaler and feature
    order are kept, and each fit is logged as a child of the run that it continues.
    """
    feeds = Feeds(spark, folder)
    stores = open_stores(spark, "continue_training_run", feeds, workspace=workspace)
    prepared = preds = None
    for _ in range(2):
        row, start = load_model(stores.registry.table(), name, version=version)
        if prepared is None:
            prepared = prepare(price_training_rows(spark, feeds), start.features, validation=0.0)
        config = TrainConfig(hidden=tuple(w.shape[1] for w in start.weights[:-1]), epochs=epochs)
        _, version, preds, _ = train_and_log(
            spark, stores, prepared, config, name, parent_run_id=row["run_id"], initial=start,
            initial_opt=stores.registry.optimizer_state(name, version), use_model_scaler=True,
            params={"continued_from": f"{name}/{version}"})
    return preds


# -- hyperparameter search ---------------------------------------------------------------

SEARCH_EPOCHS = 10


def holdout_frame(prepared: Prepared) -> DataFrame:
    """All rows scaled with the training scaler; test rows flagged as the scored hold-out."""
    return apply_scaler(prepared.rows, prepared.scaler).withColumn(
        "_hold", F.col("split") == "test")


def search_shards(prepared: Prepared, seed: int = 0):
    """Shard rows for a search: training rows fit, test rows are the scored hold-out."""
    return prepare_shards(holdout_frame(prepared), KEY, prepared.features, LABEL, "_hold", seed)


def run_trials(spark: SparkSession, prepared: Prepared, trials: Sequence, epochs: int = SEARCH_EPOCHS,
               seed: int = 0, shards=None) -> list[tuple]:
    """Train one network per trial side by side; returns (trial, hold-out MSE, status).

    ``trials`` are :class:`hearth.ml.search.Trial` values; ``shards`` (from
    :func:`search_shards`) lets the waves of one search share their rows, which stay cached.
    """
    data = shards if shards is not None else search_shards(prepared, seed)
    states = {}
    for t in trials:
        config = TrainConfig(hidden=(t.dense_l1, t.dense_l2), optimizer=t.optimizer_name,
                             learning_rate=t.learning_rate, epochs=epochs, patience=None,
                             seed=seed + t.trial_id)
        states[t.trial_id] = new_state(config, prepared.features, prepared.scaler.mean,
                                       prepared.scaler.scale)
    try:
        run_wave(spark, data, states, raise_errors=False)
    finally:
        if shards is None:
            data.release()
    out = []
    for t in trials:
        loss = states[t.trial_id].history[-1]["val_loss"] if states[t.trial_id].history else None
        ok = loss is not None and math.isfinite(loss)
        out.append((t, loss if ok else None, "ok" if ok else "fail"))
    return out


def trial_rows(spark: SparkSession, experiment: str, results: list[tuple]) -> DataFrame:
    rows = [(t.trial_id, experiment, float(t.dense_l1), float(t.dense_l2), t.learning_rate,
             t.optimizer, loss, status, now()) for t, loss, status in results]
    return spark.createDataFrame(rows, TRIALS_SCHEMA)


def run_trial_wave(spark: SparkSession, folder: str, n: int = 30, seed: int = 0,
                   epochs: int = SEARCH_EPOCHS) -> DataFrame:
    """Train ``n`` sampled configurations side by side and report each hold-out loss."""
    feeds = Feeds(spark, folder)
    stores = open_stores(spark, "run_trial_wave", feeds)
    prepared = prepare(raw_feature_rows(feeds), RAW_FEATURES)
    results = run_trials(spark, prepared, trials_from(sample_space(spark, n, seed)), epochs, seed)
    stores.results.append({"trials": trial_rows(spark, f"{EXPERIMENT}/wave", results)})
    return spark.createDataFrame([(t.trial_id, loss, status) for t, loss, status in results],
                                 "trial_id bigint, loss double, status string")


def tune_hyperparameters(spark: SparkSession, folder: str, max_evals: int = 30, wave: int = 10,
                         seed: int = 0, epochs: int = SEARCH_EPOCHS) -> DataFrame:
    """Adaptive search: a random first wave, then waves proposed by TPE from finished trials."""
    feeds = Feeds(spark, folder)
    stores = open_stores(spark, "tune_hyperparameters", feeds)
    experiment = f"{EXPERIMENT}/search"
    prepared = prepare(raw_feature_rows(feeds), RAW_FEATURES)
    shards = search_shards(prepared, seed)
    finished: list[tuple] = []
    while len(finished) < max_evals:
        size = min(wave, max_evals - len(finished))
        if not finished:
            batch = trials_from(sample_space(spark, size, seed))
        else:
            batch = tpe_propose([(t, loss) for t, loss, _ in finished], size, len(finished), seed)
        finished += run_trials(spark, prepared, batch, epochs, seed, shards)
    shards.release()
    table = trial_rows(spark, experiment, finished)
    stores.results.append({"trials": table})
    best = min((loss for _, loss, status in finished if status == "ok"), default=None)
    stores.results.log_run(experiment, {"max_evals": str(max_evals), "wave": str(wave),
                                        "epochs": str(epochs), "algo": "tpe"}, [], best)
    return spark.createDataFrame(
        [(t.trial_id, t.dense_l1, t.dense_l2, t.learning_rate, t.optimizer_name, loss, status)
         for t, loss, status in finished],
        "trial_id bigint, dense_l1 bigint, dense_l2 bigint, learning_rate double, "
        "optimizer string, loss double, status string")


@dataclass
class FoldedShards:
    """Packed rows for each fold; network ``n`` trains on fold ``n`` modulo their number."""

    folds: list[ShardedData]

    def for_trials(self, trials: Sequence[int]) -> DataFrame:
        dealt = [(fold, [t for t in trials if t % len(self.folds) == f]) for f, fold in enumerate(self.folds)]
        return reduce(DataFrame.union, [fold.for_trials(own) for fold, own in dealt if own])

    def release(self) -> None:
        for fold in self.folds:
            fold.release()


def cross_validate_best_trials(spark: SparkSession, folder: str, experiment: str = "/shared/house_price/e00000000",
                               top: int = 5, folds: int = 5, epochs: int = SEARCH_EPOCHS, seed: int = 0) -> DataFrame:
    """Errors of a search's best settings on each fold of the training rows, next to those of the mean price.

    The test rows take no part. All networks train side by side, each scaled by the rows of
    its other folds.
    """
    feeds = Feeds(spark, folder)
    trials = trial_leaderboard(spark, folder, top).where(F.col("experiment") == experiment).orderBy("rank").collect()
    schema = "trial_id bigint, fold bigint, train_rows bigint, test_rows bigint, mse double, baseline_mse double"
    train = prepare(raw_feature_rows(feeds), RAW_FEATURES).train().withColumn("_shuffled", row_hash(seed, "folds", KEY))
    rows = add_surrogate_key(train, "_place", ["_shuffled", KEY]).withColumn(
        "fold", F.col("_place") % folds).checkpoint(eager=True)
    sizes = {r.fold: r for r in rows.groupBy("fold").agg(F.count("*").alias("n"), F.sum(LABEL).alias("total")).collect()}
    count, total = sum(r.n for r in sizes.values()), sum(r.total for r in sizes.values())
    if not trials or len(sizes) < folds:  # nothing to compare, or fewer rows than folds
        return spark.createDataFrame([], schema)
    means = F.array(*[F.lit((total - sizes[f].total) / (count - sizes[f].n)) for f in range(folds)])
    baseline = {r.fold: r.mse for r in rows.groupBy("fold").agg(
        F.avg(F.pow(F.col(LABEL) - means[F.col("fold")], F.lit(2))).alias("mse")).collect()}
    scalers = [fit_scaler(rows.where(F.col("fold") != f), RAW_FEATURES) for f in range(folds)]
    shards = FoldedShards([prepare_shards(
        apply_scaler(rows, scaler).withColumn("_hold", F.col("fold") == f), KEY, RAW_FEATURES, LABEL, "_hold", seed)
        for f, scaler in enumerate(scalers)])
    states = {i * folds + f: new_state(
        TrainConfig(hidden=(int(t.dense_l1), int(t.dense_l2)), optimizer=t.optimizer, learning_rate=t.learning_rate,
                    epochs=epochs, patience=None, seed=seed + i), RAW_FEATURES, scaler.mean, scaler.scale)
        for i, t in enumerate(trials) for f, scaler in enumerate(scalers)}
    try:
        run_wave(spark, shards, states, raise_errors=False)
    finally:
        shards.release()
    report = []
    for network, state in states.items():
        i, f = divmod(network, folds)
        mse = state.history[-1]["val_loss"]
        report.append((trials[i].trial_id, f, count - sizes[f].n, sizes[f].n,
                       mse if mse is not None and math.isfinite(mse) else None, baseline[f]))
    return spark.createDataFrame(report, schema)


def refit_and_register_best(spark: SparkSession, folder: str,
                            experiment: str = "/shared/house_price/e00000000",
                            epochs: int = 35) -> DataFrame:
    """Refit a fresh network with a search's winning parameters, on all training rows, and register it."""
    feeds = Feeds(spark, folder)
    best = best_trials(feeds.trials).where(F.col("experiment") == experiment).collect()
    if not best:
        raise LookupError(f"search {experiment} has no successful trial")
    b = best[0]
    stores = open_stores(spark, "refit_and_register_best", feeds)
    config = TrainConfig(hidden=(int(b.dense_l1), int(b.dense_l2)), optimizer=b.optimizer,
                         learning_rate=float(b.learning_rate), epochs=epochs)
    prepared = prepare(raw_feature_rows(feeds), RAW_FEATURES, validation=0.0)
    _, version, preds, _ = train_and_log(spark, stores, prepared, config, RAW_MODEL_NAME,
                                         experiment=experiment,
                                         params={"best_trial": str(b.trial_id)})
    test_mse = mse_of(preds)
    return spark.createDataFrame(
        [(RAW_MODEL_NAME, version, "None", int(b.dense_l1), int(b.dense_l2), b.optimizer,
          float(b.learning_rate), test_mse)],
        "name string, version bigint, stage string, dense_l1 bigint, dense_l2 bigint, "
        "optimizer string, learning_rate double, test_mse double")


def register_model_version(spark: SparkSession, folder: str, epochs: int = 35) -> DataFrame:
    """Fit a price network and register it as the next 'house_price' version.

    Returns the registry after the append: name, version and stage of every version.
    """
    feeds = Feeds(spark, folder)
    stores = open_stores(spark, "register_model_version", feeds)
    prepared = prepare(price_training_rows(spark, feeds), MODEL_FEATURES)
    train_and_log(spark, stores, prepared, TrainConfig(epochs=epochs), MODEL_NAME)
    return stores.registry.table().select("name", "version", "stage")


def log_training_run(spark: SparkSession, folder: str, epochs: int = 35) -> DataFrame:
    """Fit a price network and append the run (parameters, history, test MSE, predictions).

    Returns the logged run's epochs with its test MSE, read back from the result tables.
    """
    feeds = Feeds(spark, folder)
    stores = open_stores(spark, "log_training_run", feeds, seed_runs=True)
    prepared = prepare(price_training_rows(spark, feeds), MODEL_FEATURES)
    run_id, _, _, _ = train_and_log(spark, stores, prepared, TrainConfig(epochs=epochs), MODEL_NAME)
    runs = stores.results.table("runs").where(F.col("run_id") == run_id)
    history = stores.results.table("history").where(F.col("run_id") == run_id)
    return history.join(runs.select("run_id", "status", "eval_result"), "run_id").select(
        "experiment", "run_id", "epoch", "loss", "val_loss", "status", "eval_result")


def delete_experiment_records(spark: SparkSession, folder: str,
                              experiment: str = "/shared/house_price/e00000000") -> DataFrame:
    """Load the delivered run records into the result tables, then delete one experiment.

    A second delete of the same experiment removes nothing and succeeds.
    """
    feeds = Feeds(spark, folder)
    ws = open_workspace(spark, "delete_experiment_records")
    store = ResultStore(spark, ws.path("results"))
    store.import_runs(feeds.runs, feeds.run_history)
    removed = store.delete_experiment(experiment)
    again = store.delete_experiment(experiment)
    if any(again.values()):
        raise RuntimeError("a repeated delete removed rows")
    return spark.createDataFrame([("runs", removed["runs"]), ("run_history", removed["history"])],
                                 "table_name string, rows_removed bigint")


def teardown(spark: SparkSession, ws: Workspace, store: ResultStore, registry: ModelRegistry,
             experiment: str, model_name: str) -> DataFrame:
    """Drop the three namespaces with their tables, an experiment's records and a model's versions.

    Of the tables' files, those go that this process wrote into the workspace.
    """
    report = []
    for db in ws.namespaces():
        exists = spark.catalog.databaseExists(db)
        tables = len(list_tables(spark, db)) if exists else 0
        drop_database(spark, db, if_exists=True)
        report.append(("namespace", db, tables))
    report.append(("files", ws.root, remove_written_snapshots(spark, ws.root)))
    removed = store.delete_experiment(experiment)
    report.append(("experiment", experiment, removed["runs"] + removed["history"]))
    report.append(("model", model_name, registry.delete(model_name)))
    return spark.createDataFrame(report, "kind string, name string, removed bigint")
