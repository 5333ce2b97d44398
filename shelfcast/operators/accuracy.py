"""Forecast accuracy metrics. Negative predictions are clipped to 0 before evaluation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import PREDICTION, SERIES_KEY, SERIES_DAY_KEY, TARGET
from shelfcast.functions.numbers import ColumnOrName, clip_at_zero, finite_or_null
from shelfcast.operators.ranking import (
    get_latest_records,
    add_row_number_single_partition,
)
from shelfcast.operators.stacking import aggregate_to_rows

# Sales from one week earlier: the baseline that every model must beat.
SEASONAL_NAIVE = "lag_7"

# A rerun writes the same key with a higher forecast_id.
FORECAST_KEY = ("model_name", *SERIES_DAY_KEY)


def forecast_error(prediction: ColumnOrName = PREDICTION) -> Column:
    """Return predicted minus actual sales, or null if either is missing."""
    return clip_at_zero(finite_or_null(prediction)) - F.col(TARGET)


def mean_absolute_error(prediction: ColumnOrName = PREDICTION) -> Column:
    """Return an aggregate expression for the unweighted mean absolute error."""
    return F.avg(F.abs(forecast_error(prediction)))


def naive_forecast(holdout_df: DataFrame) -> DataFrame:
    """Return the seasonal naive forecast and its ``abs_error`` for each row."""
    return holdout_df.select(
        *SERIES_DAY_KEY,
        TARGET,
        clip_at_zero(SEASONAL_NAIVE).alias(PREDICTION),
        F.abs(forecast_error(SEASONAL_NAIVE)).alias("abs_error"),
    )


def baseline_forecasts() -> dict[str, ColumnOrName]:
    """Return the baseline forecasts by name. On sparse demand, predicting 0 is hard to beat."""
    features = ("lag_1", "lag_7", "lag_28", "rolling_mean_7")
    return {**{name: name for name in features}, "zero": F.lit(0.0)}


def leaderboard(
    holdout_df: DataFrame, predictions: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Rank named predictions by ``mae``, evaluating all of them on the same rows in one pass."""
    scores = [
        F.struct(
            F.lit(model_name).alias("model"),
            F.count("*").alias("holdout_rows"),
            mean_absolute_error(prediction).alias("mae"),
        )
        for model_name, prediction in predictions.items()
    ]
    return add_row_number_single_partition(
        aggregate_to_rows(holdout_df, scores), F.asc_nulls_last("mae"), "model"
    )


def latest_runs(forecasts_df: DataFrame) -> DataFrame:
    """Return the latest forecast per model, series and day, with no fallback to earlier runs."""
    return get_latest_records(forecasts_df, FORECAST_KEY, ["forecast_id"])


def scored_runs(forecasts_df: DataFrame) -> DataFrame:
    """Return the latest runs that have both a prediction and actual sales, with their ``error``."""
    return (
        latest_runs(forecasts_df)
        .withColumn("error", forecast_error())
        .filter(F.isnotnull("error"))
    )


def store_errors(forecasts_df: DataFrame) -> DataFrame:
    """Compute ``mae`` and ``bias`` per model and store. Positive bias means over-forecasting."""
    return (
        scored_runs(forecasts_df)
        .groupBy("model_name", "store_id")
        .agg(
            F.count("*").alias("scored_rows"),
            F.avg(F.abs("error")).alias("mae"),
            F.avg("error").alias("bias"),
        )
    )


def daily_errors(runs_df: DataFrame) -> DataFrame:
    """Compute scored and skipped row counts and ``mae`` per model and date from the latest runs."""
    is_scored = F.isnotnull(forecast_error())
    return runs_df.groupBy("model_name", "date").agg(
        F.count_if(is_scored).alias("scored_rows"),
        F.count_if(~is_scored).alias("skipped_rows"),
        mean_absolute_error().alias("mae"),
    )


def best_model_per_series(forecasts_df: DataFrame) -> DataFrame:
    """Select each series' lowest-MAE model, using only the days that all its models scored.

    Reruns are deduplicated before repartitioning, so a series has one row per model and day.
    """
    runs_df = (
        scored_runs(forecasts_df)
        .select(*FORECAST_KEY, "error")
        .repartition(*SERIES_KEY)
    )
    models_per_series = F.size(
        F.collect_set("model_name").over(Window.partitionBy(*SERIES_KEY))
    )
    models_per_day = F.count("*").over(Window.partitionBy(*SERIES_DAY_KEY))
    errors_df = (
        runs_df.withColumns(
            {"candidates": models_per_series, "present": models_per_day}
        )
        .filter(F.col("present") == F.col("candidates"))
        .groupBy(*SERIES_KEY, "candidates", "model_name")
        .agg(
            F.avg(F.abs("error")).alias("mae"),
            F.count("*").cast("int").alias("shared_days"),
        )
    )
    best_model = F.min(
        F.struct("mae", "model_name", "candidates", "shared_days")
    ).alias("best")
    return (
        errors_df.groupBy(*SERIES_KEY)
        .agg(best_model)
        .select(
            *SERIES_KEY,
            "best.model_name",
            "best.mae",
            "best.candidates",
            "best.shared_days",
        )
    )
