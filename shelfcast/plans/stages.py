"""Pipeline stages from raw inputs to recommendations, each with persisted input and output.

Every stage can be scheduled independently. It overwrites its previous output and returns the rows
it wrote. If an input or required column is missing, it raises an error naming it.
"""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import defaults
from shelfcast.columns import (
    MODEL_FEATURES,
    PREDICTION,
    SERIES_KEY,
    SERIES_DAY_KEY,
    TARGET,
)
from shelfcast.functions.stock import DEFAULT_COST_RATES, Costs
from shelfcast.models.base import batches_by_rows, load_model, save_model
from shelfcast.operators import features, stock
from shelfcast.operators.demand import demand_report
from shelfcast.operators.history import build_priced_history
from shelfcast.operators.new_days import new_day_features
from shelfcast.operators.panel import build_downcast_panel, explode_history
from shelfcast.operators.recommendations import PLAN_COLUMNS, build_recommendations
from shelfcast.operators.split import TimeSplit, split_by_time
from shelfcast.operators.wide import filter_inputs_by_state
from shelfcast.sources import schemas
from shelfcast.sources.bucketed import read_bucketed, write_bucketed
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.tables import RawInputs

# Full and holdout forecast tables share these columns, so the planning stage can read either.
FORECAST_COLUMNS = (*schemas.FORECAST, "recommended_stock")


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the bucketed panel at ``path``."""
    return read_bucketed(
        spark, path, "the panel", (*SERIES_DAY_KEY, TARGET, "sell_price")
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature table at ``path``."""
    return read_table(
        spark, path, "the feature table", (*SERIES_DAY_KEY, TARGET, *MODEL_FEATURES)
    )


def read_split(
    spark: SparkSession, features_path: str, holdout_days: int = defaults.HOLDOUT_DAYS
) -> TimeSplit:
    """Read a feature table and split its labelled rows into training and holdout sets."""
    return split_by_time(
        features.filter_labelled_rows(read_features(spark, features_path)), holdout_days
    )


def write_panel(
    inputs: RawInputs, path: str, state: str | None = None, narrow: bool = False
) -> DataFrame:
    """Write the daily panel for one state, or for all states if ``state`` is empty.

    The panel is by far the largest table. It is bucketed by series using its existing partitioning,
    so downstream windows and aggregations by series need no shuffle. With ``narrow``, numeric
    columns are downcast to the smallest type that fits, and prices to single precision.
    """
    history = build_priced_history(filter_inputs_by_state(inputs, state))
    if narrow:
        panel, _ = build_downcast_panel(history, inputs.calendar)
    else:
        panel = explode_history(history, inputs.calendar)
    return write_bucketed(panel, path, SERIES_KEY, history.partitions)


def write_demand_report(spark: SparkSession, panel_path: str, path: str) -> DataFrame:
    """Build and write the demand report from a stored panel."""
    return write_table(demand_report(read_panel(spark, panel_path)), path)


def write_features(spark: SparkSession, panel_path: str, path: str) -> DataFrame:
    """Store the feature table of a stored panel."""
    return write_table(features.add_features(read_panel(spark, panel_path)), path)


def write_new_day_features(
    inputs: RawInputs, reports: DataFrame, path: str
) -> DataFrame:
    """Store the feature table of the days that stores have reported since the history ended."""
    return write_table(new_day_features(inputs, reports), path)


def write_model(
    spark: SparkSession, features_path: str, path: str, estimator: Estimator
) -> None:
    """Fit a model on the training split of a stored feature table and save it."""
    save_model(estimator.fit(read_split(spark, features_path).train), path)


def write_forecast(
    spark: SparkSession,
    features_path: str,
    model_path: str | None,
    path: str,
    z: float = defaults.SERVICE_LEVEL_Z,
) -> DataFrame:
    """Write a saved model's forecast for every scorable row, with service-level stock.

    If ``model_path`` is None, the forecast falls back to the 7-day rolling mean.
    """
    scorable = features.filter_scorable_rows(read_features(spark, features_path))
    if model_path is None:
        scored = scorable.withColumn(PREDICTION, F.col("rolling_mean_7"))
    else:
        scored = load_model(spark, model_path).transform(scorable)
    with batches_by_rows(spark):
        return write_table(
            stock.add_service_level_stock(scored, z).select(*FORECAST_COLUMNS), path
        )


def write_holdout_forecast(
    spark: SparkSession,
    features_path: str,
    path: str,
    estimator: Estimator,
    multiplier: float = defaults.STOCK_MULTIPLIER,
) -> DataFrame:
    """Fit a model and write its holdout forecast, with stock set by a fixed multiplier."""
    split = read_split(spark, features_path)
    scored = estimator.fit(split.train).transform(split.holdout)
    with_stock = stock.add_multiplier_stock(scored, multiplier)
    return write_table(with_stock.select(*FORECAST_COLUMNS), path)


def write_plan(
    spark: SparkSession,
    forecast_path: str,
    path: str,
    costs: Costs = DEFAULT_COST_RATES,
) -> DataFrame:
    """Write the newsvendor plan for a stored forecast table, which may be produced externally."""
    forecasts = read_table(spark, forecast_path, "the forecast table", schemas.FORECAST)
    return write_table(stock.plan_inventory(forecasts, costs), path)


def write_recommendations(
    spark: SparkSession, plan_path: str, path: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Write one recommendation per series from a stored plan, including the ``keep`` columns."""
    plan = read_table(spark, plan_path, "the stock plan", (*PLAN_COLUMNS, *keep))
    return write_table(build_recommendations(plan, keep), path)
