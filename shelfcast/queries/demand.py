"""Demand and pricing reports. Reports that do not need prices read the wide table directly."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import demand, pricing, wide
from shelfcast.operators.history import build_priced_history
from shelfcast.plans import stages
from shelfcast.queries._shared import raw_inputs, materialize_panel
from shelfcast.sources.tables import RetailTables
from shelfcast.sources.workspace import new_scratch_path


def _day_totals(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    tables = RetailTables(spark, data_dir)
    return demand.daily_sales_totals(tables.sales_wide(), tables.calendar(), by)


def _series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.series_totals(RetailTables(spark, data_dir).sales_wide())


def _daily_sales_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_priced_history(raw_inputs(spark, data_dir)).cells()


def demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the panel, run the full demand analysis and write it as a single report."""
    panel_path = materialize_panel(spark, data_dir)
    return stages.write_demand_report(
        spark, panel_path, new_scratch_path(spark, "demand-report")
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total units sold per date."""
    return demand.daily_sales(_day_totals(spark, data_dir))


def lowest_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 dates with the fewest units sold, each with its calendar event, if any."""
    return demand.lowest_sales_days(_day_totals(spark, data_dir))


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales for each day of the week, Monday to Sunday."""
    return demand.weekday_sales(_day_totals(spark, data_dir))


def event_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank calendar events by mean sales on their dates."""
    return demand.event_sales(_day_totals(spark, data_dir))


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and year-over-year growth per category."""
    return demand.monthly_seasonality(_day_totals(spark, data_dir, "cat_id"))


def event_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lift per event and category, relative to non-event days."""
    return demand.event_lift(_day_totals(spark, data_dir, "cat_id"))


def zero_sales_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of store, item and day combinations with zero sales."""
    return demand.zero_sales_ratio(
        wide.explode_sales(RetailTables(spark, data_dir).sales_wide())
    )


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by units sold."""
    return demand.category_sales(_series_totals(spark, data_dir))


def store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by units sold and report their sales per item carried."""
    return demand.store_sales(_series_totals(spark, data_dir))


def top_items_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's ten best-selling items with their share of its unit sales."""
    return demand.top_items_per_store(_series_totals(spark, data_dir))


def price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of daily sales and sell price."""
    return pricing.correlation_matrix(_daily_sales_with_prices(spark, data_dir))


def category_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between daily sales and sell price per category."""
    return pricing.price_correlation_by(
        _daily_sales_with_prices(spark, data_dir), "cat_id"
    )


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each category's sales response to price decreases and increases."""
    return pricing.promotion_effect(build_priced_history(raw_inputs(spark, data_dir)))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per department from within-series price variation."""
    return pricing.price_elasticity(_daily_sales_with_prices(spark, data_dir))


def hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly units and revenue at every level of the store and product hierarchies."""
    return pricing.hierarchy_totals(_daily_sales_with_prices(spark, data_dir))
