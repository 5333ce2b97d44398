"""Demand reports by date, product and store.

Time-based reports are built from *daily totals*: the ``units`` sold and the count of non-null
sales values (``known``) per date. Both are additive, so the data is aggregated once, map-side, and
all subsequent totals and means are computed from a table with one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.dates import day_name
from shelfcast.functions.numbers import correlation, total
from shelfcast.operators.ranking import (
    add_row_number_single_partition,
    add_row_number_distributed,
)
from shelfcast.operators.stacking import union_with_label
from shelfcast.operators.wide import (
    DAY_INDEX,
    filter_calendar_by_labels,
    day_columns,
    explode_sales,
)
from shelfcast.sources.literal import create_local_dataframe
from shelfcast.sources.workspace import checkpointed


def _daily_aggregates() -> list[Column]:
    return [total("sales").alias("units"), F.count("sales").alias("known")]


def _mean_sales() -> Column:
    return F.try_divide(F.sum("units"), F.sum("known"))


def daily_sales_totals(
    sales: DataFrame, calendar: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the wide sales table by day and ``group_cols``, and add the calendar columns.

    The calendar is joined after the aggregation. Day columns with no calendar entry are excluded.
    """
    daily_totals = (
        explode_sales(sales, group_cols)
        .groupBy(*group_cols, DAY_INDEX)
        .agg(*_daily_aggregates())
    )
    return daily_totals.join(
        filter_calendar_by_labels(calendar, day_columns(sales)), DAY_INDEX
    ).drop(DAY_INDEX)


def daily_sales(daily_totals: DataFrame) -> DataFrame:
    """Return total units per date."""
    return daily_totals.groupBy("date").agg(total("units").alias("total_sales"))


def lowest_sales_days(daily_totals: DataFrame, count: int = 15) -> DataFrame:
    """Return the dates with the lowest sales and their events, breaking ties by earliest date."""
    days = daily_totals.groupBy("date", "event_name_1").agg(
        total("units").alias("total_sales")
    )
    lowest_days = add_row_number_single_partition(
        days.orderBy("total_sales", "date").limit(count), "total_sales", "date"
    )
    return lowest_days.select("date", "place", "total_sales", "event_name_1")


def weekday_sales(daily_totals: DataFrame) -> DataFrame:
    """Return mean sales per series-day by weekday, Monday to Sunday; null if there is no data."""
    observed = daily_totals.select(F.weekday("date").alias("weekday"), "units", "known")
    all_weekdays = create_local_dataframe(
        daily_totals.sparkSession, zip(range(7)), "weekday int"
    )
    return (
        observed.unionByName(all_weekdays, allowMissingColumns=True)
        .groupBy("weekday")
        .agg(day_name("weekday").alias("day_name"), _mean_sales().alias("mean_sales"))
        .orderBy("weekday")
    )


def event_sales(daily_totals: DataFrame) -> DataFrame:
    """Rank primary events by mean sales per series-day, highest first."""
    by_event = daily_totals.filter(F.isnotnull("event_name_1")).groupBy("event_name_1")
    event_means = by_event.agg(_mean_sales().alias("mean_sales"))
    return add_row_number_single_partition(
        event_means, F.desc_nulls_last("mean_sales"), "event_name_1"
    )


def monthly_seasonality(category_totals: DataFrame) -> DataFrame:
    """Return monthly sales per category, with the year-over-year growth ratio of the mean."""
    monthly_sales = category_totals.groupBy(
        "cat_id", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(total("units").alias("total_sales"), _mean_sales().alias("mean_sales"))
    previous_year_window = (
        Window.partitionBy("cat_id", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return monthly_sales.withColumn(
        "previous_year_mean", F.max("mean_sales").over(previous_year_window)
    ).withColumn("growth_ratio", F.try_divide("mean_sales", "previous_year_mean"))


def event_lift(category_totals: DataFrame) -> DataFrame:
    """Compute the ratio of mean sales on event days to non-event days, per category and event.

    A day with two events counts for both.
    """
    event_names = F.array_distinct(
        F.array_compact(F.array("event_name_1", "event_name_2"))
    )
    event_means = (
        category_totals.withColumn("event_name", F.explode_outer(event_names))
        .groupBy("event_name", "cat_id")
        .agg(_mean_sales().alias("event_mean"))
    )
    baseline_mean = F.when(F.isnull("event_name"), F.col("event_mean"))
    return (
        event_means.withColumn(
            "ordinary_mean", F.max(baseline_mean).over(Window.partitionBy("cat_id"))
        )
        .filter(F.isnotnull("event_name"))
        .withColumn("lift", F.try_divide("event_mean", "ordinary_mean"))
    )


def zero_sales_ratio(df: DataFrame) -> DataFrame:
    """Return one row with the row count, zero-sales count and their ratio. Nulls are not zeros."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("sales") == 0).alias("zero_rows"),
    )
    return counts.withColumn("zero_ratio", F.try_divide("zero_rows", "row_count"))


def category_sales(series_totals: DataFrame) -> DataFrame:
    """Rank categories by total units, highest first."""
    category_totals = series_totals.groupBy("cat_id").agg(
        total("total_sales").alias("total_sales")
    )
    return add_row_number_distributed(category_totals, F.desc("total_sales"), "cat_id")


def store_sales(series_totals: DataFrame) -> DataFrame:
    """Rank stores by total units, highest first, with units per item to adjust for store size."""
    store_totals = (
        series_totals.groupBy("store_id")
        .agg(
            total("total_sales").alias("total_sales"), F.count("*").alias("item_count")
        )
        .withColumn("sales_per_item", F.col("total_sales") / F.col("item_count"))
    )
    return add_row_number_distributed(store_totals, F.desc("total_sales"), "store_id")


def top_items_per_store(series_totals: DataFrame, count: int = 10) -> DataFrame:
    """Return each store's best-selling items and their share of the store's units.

    Both the ranking and the store total are reduced map-side, so no single task has to process
    all items of a very large store.
    """
    # Both branches reuse this exchange instead of summing the day columns twice.
    items = series_totals.select(*SERIES_KEY, "total_sales").repartition(*SERIES_KEY)
    rank_window = Window.partitionBy("store_id").orderBy(
        F.desc("total_sales"), "item_id"
    )
    top_items = items.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= count
    )
    store_totals = items.groupBy("store_id").agg(
        F.sum("total_sales").alias("store_total")
    )
    share = F.try_divide("total_sales", "store_total").alias("store_share")
    return top_items.join(store_totals, "store_id").select(
        *SERIES_KEY, "place", "total_sales", share
    )


def demand_report(panel: DataFrame) -> DataFrame:
    """Build the full demand report for a panel, as ``section``, ``label`` and ``value`` rows."""
    daily_totals = checkpointed(
        panel.filter(F.isnotnull("date"))
        .groupBy("date", "event_name_1")
        .agg(*_daily_aggregates())
    )
    category_store_totals = panel.groupBy("cat_id", "store_id").agg(
        total("sales").alias("units")
    )
    overall_label = F.lit("all")
    sections = {
        "daily": daily_sales(daily_totals),
        "lowest_days": lowest_sales_days(daily_totals).select("date", "total_sales"),
        "weekday": weekday_sales(daily_totals).select("day_name", "mean_sales"),
        "event": event_sales(daily_totals).select("event_name_1", "mean_sales"),
        "category": category_store_totals.groupBy("cat_id").sum("units"),
        "store": category_store_totals.groupBy("store_id").sum("units"),
        "zero_ratio": zero_sales_ratio(panel).select(overall_label, "zero_ratio"),
        "price_correlation": panel.select(
            overall_label, correlation("sales", "sell_price")
        ),
    }
    output_cols = [F.col("label").cast("string"), F.col("value").cast("double")]
    section_dfs = {
        name: df.toDF("label", "value").select(*output_cols)
        for name, df in sections.items()
    }
    return union_with_label(section_dfs, "section")
