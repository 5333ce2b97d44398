"""Data quality checks and profiling jobs for the raw inputs and the panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import defaults
from shelfcast.columns import SERIES_KEY
from shelfcast.operators import coverage, narrowing, profiling, validation
from shelfcast.operators.history import build_priced_history, build_sales_history
from shelfcast.operators.panel import (
    build_panel,
    preview_panel,
    build_downcast_panel,
    panel_column_sources,
)
from shelfcast.operators.stacking import union_with_label, union_all
from shelfcast.plans import stages
from shelfcast.queries._shared import raw_inputs, store, materialize_panel
from shelfcast.sources.literal import create_local_dataframe
from shelfcast.sources.tables import RetailTables


def source_compatibility(
    spark: SparkSession, data_dir: str, state: str | None = defaults.STATE
) -> DataFrame:
    """Report row and column counts at each stage from the raw inputs to one state's joined data."""
    return validation.source_compatibility(raw_inputs(spark, data_dir), state)


def panel_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored panel's schema, shape, nulls, dates, series lengths and duplicates."""
    return validation.validate_panel(
        stages.read_panel(spark, materialize_panel(spark, data_dir))
    )


def narrow_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calendar, prices and panel with downcast numeric columns and report the types."""
    inputs = raw_inputs(spark, data_dir)
    panel_df, type_choices = build_downcast_panel(
        build_priced_history(inputs), inputs.calendar
    )
    store(panel_df, "narrow-retail_panel")
    report_rows = [("retail_panel", *choice) for choice in type_choices]
    for name, df in {
        "retail_calendar": inputs.calendar,
        "sell_prices": inputs.prices,
    }.items():
        type_choices = narrowing.choose_types(df)
        store(narrowing.apply_types(df, type_choices), f"narrow-{name}")
        report_rows += [(name, *choice) for choice in type_choices]
    return create_local_dataframe(
        spark, report_rows, f"table_name string, {narrowing.NARROWING_DDL}"
    )


def categorical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag low-cardinality string columns in the calendar, prices and panel as categorical."""
    inputs = raw_inputs(spark, data_dir)
    profiles = {
        "retail_calendar": profiling.categorical_columns(inputs.calendar),
        "sell_prices": profiling.categorical_columns(inputs.prices),
        "retail_panel": union_all(
            map(profiling.categorical_columns, panel_column_sources(inputs))
        ),
    }
    return union_with_label(profiles, "table_name")


def _profile_tables(
    spark: SparkSession, data_dir: str, profile, *names: str
) -> DataFrame:
    tables = RetailTables(spark, data_dir)
    return union_with_label(
        {name: profile(tables.as_stored(name)) for name in names}, "table_name"
    )


def source_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the input tables, including each day column."""
    table_names = (
        "sales_wide",
        "retail_calendar",
        "sell_prices",
        "sales_feed",
        "outside_forecasts",
    )
    return _profile_tables(spark, data_dir, profiling.null_counts, *table_names)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the input tables."""
    table_names = (
        "sales_wide",
        "sell_prices",
        "sales_feed",
        "price_changes",
        "stock_requests",
    )
    return _profile_tables(spark, data_dir, profiling.duplicate_rows, *table_names)


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for every column of the large input tables."""
    table_names = ("sales_feed", "sell_prices", "stock_requests")
    return _profile_tables(spark, data_dir, profiling.approx_cardinality, *table_names)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema, row count and column count of the three raw input tables."""
    table_names = ("sales_wide", "retail_calendar", "sell_prices")
    return _profile_tables(spark, data_dir, profiling.table_profile, *table_names)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the panel."""
    return profiling.null_counts(build_panel(raw_inputs(spark, data_dir)))


def _daily_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = RetailTables(spark, data_dir)
    return build_sales_history(tables.sales_wide(), tables.calendar()).cells()


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last dates of the sales history."""
    date_bounds = F.min("date").alias("first_date"), F.max("date").alias("last_date")
    return _daily_sales_rows(spark, data_dir).agg(*date_bounds)


def series_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per series after unpivoting, to check that none were dropped."""
    return (
        _daily_sales_rows(spark, data_dir)
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("row_count"))
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series: date range, selling period, null counts and longest zero-sales run."""
    return coverage.compute_series_coverage(
        build_priced_history(raw_inputs(spark, data_dir))
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a series has no price and therefore cannot be scored."""
    return coverage.find_price_gaps(build_priced_history(raw_inputs(spark, data_dir)))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five panel rows in a deterministic order."""
    return preview_panel(raw_inputs(spark, data_dir))
