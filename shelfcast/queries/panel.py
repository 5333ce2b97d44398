"""Data preparation jobs that build the daily panel, features and training data."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast import defaults
from shelfcast.columns import MODEL_FEATURES, SERIES_KEY
from shelfcast.functions.trailing import TrailingFeatures
from shelfcast.operators import features, panel, wide
from shelfcast.operators.history import build_priced_history, build_sales_history
from shelfcast.operators.quantiles import bin_edges
from shelfcast.plans import stages
from shelfcast.queries._shared import (
    raw_inputs,
    build_default_split,
    store,
    materialize_panel,
)
from shelfcast.sources.raw_csv import read_raw_csv, write_raw_csv
from shelfcast.sources.tables import RetailTables
from shelfcast.sources.workspace import new_scratch_path


def retail_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the panel of daily sales, calendar fields and prices for all states."""
    return stages.write_panel(
        raw_inputs(spark, data_dir), new_scratch_path(spark, "panel")
    )


def state_panel_from_csv(
    spark: SparkSession, data_dir: str, state: str | None = defaults.STATE
) -> DataFrame:
    """Export the raw inputs as CSV, then build and write one state's panel from those files."""
    csv_folder = new_scratch_path(spark, "raw-csv")
    write_raw_csv(raw_inputs(spark, data_dir), csv_folder)
    inputs = read_raw_csv(spark, csv_folder, line_breaks=True)
    return stages.write_panel(inputs, new_scratch_path(spark, "state-panel"), state)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar, lag and rolling features to the materialized panel and write the result."""
    return stages.write_features(
        spark, materialize_panel(spark, data_dir), new_scratch_path(spark, "features")
    )


def feature_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features and target for every row that can be scored."""
    return features.scorable_days(build_priced_history(raw_inputs(spark, data_dir)))


def fully_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features and target for rows with no nulls in any column."""
    return features.fully_complete_rows(
        features.build_features(raw_inputs(spark, data_dir))
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled row to the training or holdout set using a single cutoff date."""
    return build_default_split(spark, data_dir).marked()


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 256 equal-frequency bins for each model feature in the training set."""
    return bin_edges(build_default_split(spark, data_dir).train, MODEL_FEATURES)


def filter_state(
    spark: SparkSession, data_dir: str, state: str = defaults.STATE
) -> DataFrame:
    """Filter the wide sales table to one state."""
    return wide.filter_sales_by_state(RetailTables(spark, data_dir).sales_wide(), state)


def filter_store_prefix(
    spark: SparkSession, data_dir: str, state: str = defaults.STATE
) -> DataFrame:
    """Filter prices to stores whose ID starts with the state code."""
    return wide.filter_prices_by_state(RetailTables(spark, data_dir).prices(), state)


def melt_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide sales table to one row per series and day label."""
    return wide.melt_sales(RetailTables(spark, data_dir).sales_wide())


def join_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long-format sales with each day's date, retail week and events."""
    tables = RetailTables(spark, data_dir)
    calendar_df = tables.calendar()
    return panel.explode_history(
        build_sales_history(tables.sales_wide(), calendar_df), calendar_df
    )


def join_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily sales to the price for the corresponding retail week."""
    daily_df = build_priced_history(raw_inputs(spark, data_dir)).cells()
    return daily_df.select(*SERIES_KEY, "d", "wm_yr_wk", "sales", "sell_price")


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate prices by series and week, write them to Parquet and read them back."""
    return store(
        panel.deduplicate_prices(RetailTables(spark, data_dir).prices()), "prices"
    )


def _daily_rows(
    spark: SparkSession, data_dir: str, trailing: TrailingFeatures
) -> DataFrame:
    tables = RetailTables(spark, data_dir)
    history = build_sales_history(tables.sales_wide(), tables.calendar())
    daily_df = features.cells_with_features(history, trailing)
    return daily_df.select(*SERIES_KEY, "d", "date", "sales", *trailing.names)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with the month, ISO week, weekday and weekend flag."""
    no_trailing_features = TrailingFeatures(lags=(), means=(), deviations=())
    return features.add_calendar_features(
        _daily_rows(spark, data_dir, no_trailing_features)
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with lags of 1, 7, 14 and 28 days."""
    return _daily_rows(spark, data_dir, TrailingFeatures(means=(), deviations=()))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with the rolling mean and standard deviation of the preceding days."""
    return _daily_rows(spark, data_dir, TrailingFeatures(lags=()))
