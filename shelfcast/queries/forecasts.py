"""Jobs for model training, forecasting and forecast evaluation.

Jobs that save a model take a ``models_folder``, and jobs that write a forecast take an
``output_folder``. Both default to a new folder in shared storage. Jobs that run 400 boosting rounds
enable tree ``overlap``; set it to false for standard boosting, which needs nine times the passes.
"""

from itertools import product

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import MODEL_FEATURES, PREDICTION, SERIES_DAY_KEY, TARGET
from shelfcast.defaults import (
    HOLDING_COST_RATE,
    LOST_MARGIN_RATE,
    SCORING_DEPTH,
    SCORING_ROUNDS,
)
from shelfcast.functions.stock import Costs
from shelfcast.models import experiments
from shelfcast.models.base import load_model, save_model
from shelfcast.models.boosting import BoostedTrees, scoring_model
from shelfcast.models.forest import RandomForest
from shelfcast.models.horizon import forecast_ahead
from shelfcast.models.neural import DEEP_LAYERS, NeuralNetwork
from shelfcast.models.per_store import PerStoreRidge
from shelfcast.models.registry import ModelRegistry
from shelfcast.operators import accuracy
from shelfcast.operators.drift import compute_weekly_drift
from shelfcast.operators.history import build_priced_history
from shelfcast.operators.new_days import new_day_features
from shelfcast.operators.ranking import add_row_number_single_partition
from shelfcast.operators.scaled_error import hierarchy_errors
from shelfcast.operators.split import TimeSplit, holdout_rows
from shelfcast.operators.stock import plan_inventory
from shelfcast.plans import scoring, stages
from shelfcast.queries._shared import (
    raw_inputs,
    build_default_split,
    materialize_features,
)
from shelfcast.sources.literal import create_local_dataframe
from shelfcast.sources.tables import RetailTables
from shelfcast.sources.workspace import new_scratch_path

# Hyperparameter grid for model_tuning.
TUNING_RATES = (0.05, 0.1)
TUNING_DEPTHS = (3, 6, 9)


def _path(spark: SparkSession, folder: str | None, name: str) -> str:
    return f"{folder}/{name}" if folder else new_scratch_path(spark, name)


def _holdout_predictions(
    model: Transformer, split: TimeSplit, *extra_columns: str
) -> DataFrame:
    predictions_df = model.transform(split.holdout)
    return predictions_df.select(
        *SERIES_DAY_KEY, TARGET, accuracy.SEASONAL_NAIVE, PREDICTION, *extra_columns
    )


def _fit_and_forecast(
    estimator: Estimator, split: TimeSplit, *extra_columns: str
) -> DataFrame:
    return _holdout_predictions(estimator.fit(split.train), split, *extra_columns)


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal naive forecast (sales lagged by 7 days) for the holdout set."""
    return accuracy.naive_forecast(holdout_rows(raw_inputs(spark, data_dir)))


def naive_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout MAE of the seasonal naive baseline."""
    return holdout_rows(raw_inputs(spark, data_dir)).agg(
        F.count("*").alias("holdout_rows"),
        accuracy.mean_absolute_error(accuracy.SEASONAL_NAIVE).alias("mae"),
    )


def baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the baseline forecasts, which need no training, by holdout error."""
    holdout_df = holdout_rows(raw_inputs(spark, data_dir))
    return accuracy.leaderboard(holdout_df, accuracy.baseline_forecasts())


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single random forest on all series and forecast the holdout set."""
    return _fit_and_forecast(RandomForest(), build_default_split(spark, data_dir))


def boosted_forecast(
    spark: SparkSession,
    data_dir: str,
    models_folder: str | None = None,
    overlap: bool = True,
) -> DataFrame:
    """Train gradient-boosted trees on all series, save the model and forecast the holdout set."""
    split = build_default_split(spark, data_dir)
    model = BoostedTrees(overlap=overlap).fit(split.train)
    save_model(model, _path(spark, models_folder, "boosted-model"))
    return _holdout_predictions(model, split)


def neural_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default neural regressor and return holdout predictions with the naive baseline."""
    return _fit_and_forecast(NeuralNetwork(), build_default_split(spark, data_dir))


def deep_neural_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the larger neural regressor to test whether more capacity reduces holdout error."""
    return _fit_and_forecast(
        NeuralNetwork(hidden=DEEP_LAYERS), build_default_split(spark, data_dir)
    )


def per_store_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one ridge regression model per store and forecast the holdout set."""
    return _fit_and_forecast(
        PerStoreRidge(), build_default_split(spark, data_dir), "store_train_rows"
    )


def saved_model_forecast(
    spark: SparkSession,
    data_dir: str,
    models_folder: str | None = None,
    rounds: int = SCORING_ROUNDS,
    max_depth: int = SCORING_DEPTH,
) -> DataFrame:
    """Train and save the scoring model, then reload it and forecast the holdout set."""
    split = build_default_split(spark, data_dir)
    model_path = _path(spark, models_folder, "model")
    save_model(scoring_model(rounds, max_depth).fit(split.train), model_path)
    return _holdout_predictions(load_model(spark, model_path), split)


def batch_forecast(
    spark: SparkSession,
    data_dir: str,
    models_folder: str | None = None,
    output_folder: str | None = None,
    rounds: int = SCORING_ROUNDS,
    max_depth: int = SCORING_DEPTH,
) -> DataFrame:
    """Score the full history with a saved model, add service-level stock and write the result."""
    features_path = materialize_features(spark, data_dir)
    model_path = _path(spark, models_folder, "model")
    stages.write_model(
        spark, features_path, model_path, scoring_model(rounds, max_depth)
    )
    forecast_path = _path(spark, output_folder, "forecast")
    return stages.write_forecast(spark, features_path, model_path, forecast_path)


def holdout_forecast(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Train the neural regressor and write its holdout forecast with a 20% stock buffer."""
    features_path = materialize_features(spark, data_dir)
    forecast_path = _path(spark, output_folder, "forecast")
    return stages.write_holdout_forecast(
        spark, features_path, forecast_path, NeuralNetwork()
    )


def score_new_days(
    spark: SparkSession,
    data_dir: str,
    registry_folder: str | None = None,
    output_folder: str | None = None,
    holding_cost_rate: float = HOLDING_COST_RATE,
    lost_margin_rate: float = LOST_MARGIN_RATE,
) -> DataFrame:
    """Score newly reported days with the promoted model and build their inventory plan.

    If ``registry_folder`` is given, no model is trained. Otherwise, the job first trains the
    scoring model on the wide sales history only and promotes it in a new registry.
    """
    cost_rates = Costs(holding_cost_rate, lost_margin_rate)
    if registry_folder is None:
        registry_folder = new_scratch_path(spark, "registry")
        registry = ModelRegistry(spark, registry_folder)
        split = build_default_split(spark, data_dir)
        registry.promote(registry.train("boosted_trees", scoring_model(), split))
    tables = RetailTables(spark, data_dir)
    folder = output_folder or new_scratch_path(spark, "scoring")
    stages.write_new_day_features(
        tables.raw_inputs(), tables.sales_feed(), f"{folder}/features"
    )
    plan_df = scoring.score_with_promoted(
        spark, f"{folder}/features", registry_folder, folder, cost_rates
    )
    return plan_df.drop("critical_ratio", "safety_factor_z")


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    days: int = 28,
    rounds: int = SCORING_ROUNDS,
    max_depth: int = SCORING_DEPTH,
) -> DataFrame:
    """Forecast future days recursively, using each day's predictions in the next day's lags."""
    model = scoring_model(rounds, max_depth).fit(
        build_default_split(spark, data_dir).train
    )
    return forecast_ahead(raw_inputs(spark, data_dir), model, days)


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    rounds: int = SCORING_ROUNDS,
    max_depth: int = SCORING_DEPTH,
) -> DataFrame:
    """Forecast sales and plan inventory for the first day after the sales history."""
    plan_df = plan_inventory(recursive_forecast(spark, data_dir, 1, rounds, max_depth))
    return plan_df.drop("horizon", "critical_ratio", "safety_factor_z")


def model_leaderboard(
    spark: SparkSession, data_dir: str, overlap: bool = True
) -> DataFrame:
    """Rank the naive baseline, random forest and boosted trees by error on the same holdout set."""
    split = stages.read_split(spark, materialize_features(spark, data_dir))
    estimators = {
        "random_forest": RandomForest(),
        "boosted_trees": BoostedTrees(overlap=overlap),
    }
    return experiments.compare_models(split, estimators)


def model_selection(
    spark: SparkSession,
    data_dir: str,
    models_folder: str | None = None,
    output_folder: str | None = None,
    overlap: bool = True,
) -> DataFrame:
    """Rank all five models on the same holdout set, save the best one and write its forecast."""
    estimators = {
        "random_forest": RandomForest(),
        "boosted_trees": BoostedTrees(overlap=overlap),
        "network": NeuralNetwork(),
        "deep_network": NeuralNetwork(hidden=DEEP_LAYERS),
    }
    features_path = materialize_features(spark, data_dir)
    model_path = _path(spark, models_folder, "winner")
    folder = output_folder or new_scratch_path(spark, "selection")
    return scoring.select_model(spark, features_path, estimators, model_path, folder)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the random forest against the naive baseline, retraining at three cutoff dates."""
    return experiments.rolling_backtest(
        build_default_split(spark, data_dir).rows, RandomForest()
    )


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the neural regressor with early stopping and return its per-epoch losses."""
    return (
        NeuralNetwork().fit(build_default_split(spark, data_dir).train).history(spark)
    )


def boosting_curve(
    spark: SparkSession, data_dir: str, overlap: bool = True
) -> DataFrame:
    """Return training and holdout error per boosting round to show where improvement stops."""
    split = build_default_split(spark, data_dir)
    return experiments.error_curve(
        BoostedTrees(overlap=overlap).fit(split.train), split
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by random forest importance, measured as reduction in squared error."""
    train_df = build_default_split(spark, data_dir).train
    train_row_count = train_df.count()
    importances = RandomForest().fit(train_df).importances()
    rows = [
        (feature, train_row_count, importance)
        for feature, importance in importances.items()
    ]
    importance_df = create_local_dataframe(
        spark, rows, "feature string, train_rows bigint, importance double"
    )
    return add_row_number_single_partition(
        importance_df, F.desc("importance"), "feature"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly feature drift between newly reported days and the training set."""
    tables = RetailTables(spark, data_dir)
    new_features_df = new_day_features(tables.raw_inputs(), tables.sales_feed())
    train_df = build_default_split(spark, data_dir).train
    return compute_weekly_drift(
        train_df, new_features_df.dropna(subset=list(MODEL_FEATURES))
    )


def model_tuning(
    spark: SparkSession,
    data_dir: str,
    models_folder: str | None = None,
    rounds: int = 40,
) -> DataFrame:
    """Tune boosted tree depth and learning rate on a validation split and save the best model."""
    candidates = [
        BoostedTrees(rounds=rounds, learning_rate=rate, max_depth=depth)
        for rate, depth in product(TUNING_RATES, TUNING_DEPTHS)
    ]
    tuning_result = experiments.tune(build_default_split(spark, data_dir), candidates)
    save_model(tuning_result.model, _path(spark, models_folder, "tuned-model"))
    return tuning_result.report(spark)


def model_versioning(
    spark: SparkSession,
    data_dir: str,
    registry_folder: str | None = None,
    trees: int = RandomForest.trees,
    rounds: int = SCORING_ROUNDS,
    max_depth: int = SCORING_DEPTH,
) -> DataFrame:
    """Register a random forest and the scoring model, promote the best run and list all runs."""
    split = build_default_split(spark, data_dir)
    registry = ModelRegistry(
        spark, registry_folder or new_scratch_path(spark, "registry")
    )
    estimators = {
        "random_forest": RandomForest(trees=trees),
        "boosted_trees": scoring_model(rounds, max_depth),
    }
    registry.train_all(estimators, split)
    registry.promote_best()
    return registry.runs()


def store_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE and bias of external forecasts per model and store."""
    return accuracy.store_errors(RetailTables(spark, data_dir).forecasts())


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the external forecast model with the lowest MAE for each store and item."""
    return accuracy.best_model_per_series(RetailTables(spark, data_dir).forecasts())


def hierarchy_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted RMSSE of external forecasts at each location and product level."""
    tables = RetailTables(spark, data_dir)
    return hierarchy_errors(
        tables.forecasts(), build_priced_history(tables.raw_inputs())
    )
