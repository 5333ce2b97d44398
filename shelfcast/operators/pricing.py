"""Reports on the relationship between sales and shelf prices."""

import datetime
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.arrays import literal_array
from shelfcast.functions.numbers import (
    correlation,
    pair_count,
    total,
    has_multiple_values,
)
from shelfcast.operators.history import SeriesHistory
from shelfcast.operators.stacking import aggregate_to_rows
from shelfcast.operators.wide import DAY_INDEX

_LOCATION_LEVELS = {"state": "state_id", "store": "store_id"}
_PRODUCT_LEVELS = {"category": "cat_id", "department": "dept_id"}


def correlation_matrix(
    panel: DataFrame, columns: tuple[str, ...] = ("sales", "sell_price")
) -> DataFrame:
    """Return the pairwise-complete row count and correlation for each ordered pair of columns."""

    def build_entry(a: str, b: str) -> Column:
        # Sorting the pair lets both halves of the matrix share one set of aggregates.
        pair = sorted((a, b))
        coefficient = (
            F.when(has_multiple_values(a), 1.0) if a == b else correlation(*pair)
        )
        return F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            pair_count(*pair).alias("pair_count"),
            coefficient.alias("correlation"),
        )

    return aggregate_to_rows(
        panel, [build_entry(a, b) for a, b in product(columns, repeat=2)]
    )


def price_correlation_by(panel: DataFrame, group_col: str) -> DataFrame:
    """Compute the sales-price correlation within each group, excluding between-group effects."""
    return panel.groupBy(group_col).agg(
        pair_count("sales", "sell_price").alias("pair_count"),
        correlation("sales", "sell_price").alias("correlation"),
    )


def promotion_effect(history: SeriesHistory) -> DataFrame:
    """Compare sales with seven days earlier, by category and price change (cut, rise or same).

    The earlier day is looked up by index in the series' arrays, which avoids a self-join.
    """
    index_by_date = {day.date: index for index, day in enumerate(history.days)}
    one_week = datetime.timedelta(days=7)
    lag_indices = [
        day.date and index_by_date.get(day.date - one_week) for day in history.days
    ]
    lag_index = F.get(literal_array(lag_indices, "int"), F.col(DAY_INDEX))

    price = F.col("sell_price")
    old_price = F.col("old_price")
    price_change = (
        F.when(price < old_price, "cut")
        .when(price > old_price, "rise")
        .otherwise("same")
    )
    return (
        history.cells()
        .withColumn("old_sales", history.sales_on(lag_index))
        .withColumn("old_price", history.price_on(lag_index))
        .filter(
            F.isnotnull("sales")
            & F.isnotnull("old_sales")
            & (price > 0)
            & (old_price > 0)
        )
        .groupBy("cat_id", price_change.alias("price_move"))
        .agg(
            F.count("*").alias("pair_count"),
            F.sum("old_sales").alias("units_before"),
            F.sum("sales").alias("units_after"),
        )
        .withColumn("sales_ratio", F.try_divide("units_after", "units_before"))
    )


def price_elasticity(panel: DataFrame) -> DataFrame:
    """Estimate the within-series slope of log weekly units on log price for each department.

    Centring on each series' own means removes product and store fixed effects. The centred sums
    equal each series' covariance and variance multiplied by its week count, so three successive
    aggregations compute the slope without a window.
    """
    weekly_sales = (
        panel.filter(F.col("sell_price") > 0)
        .groupBy("dept_id", *SERIES_KEY, "wm_yr_wk")
        .agg(F.sum("sales").alias("units"), F.max("sell_price").alias("price"))
        .filter(F.col("units") > 0)
    )
    log_price = F.log("price")
    log_units = F.log("units")
    weight = F.when(has_multiple_values("price"), F.count("*"))
    series_stats = weekly_sales.groupBy("dept_id", *SERIES_KEY).agg(
        F.count("*").alias("weeks"),
        (weight * F.covar_pop(log_price, log_units)).alias("xy"),
        (weight * F.var_pop(log_price)).alias("xx"),
    )
    return series_stats.groupBy("dept_id").agg(
        F.count("*").alias("series_count"),
        F.sum("weeks").alias("week_count"),
        F.try_divide(F.sum("xy"), F.sum("xx")).alias("elasticity"),
    )


def _level_and_id_columns(dimension: str, levels: dict[str, str]) -> list[Column]:
    level_names = [
        F.when(F.grouping(column) == 0, level) for level, column in levels.items()
    ]
    return [
        F.coalesce(*level_names, F.lit("all")).alias(f"{dimension}_level"),
        F.coalesce(*levels.values(), F.lit("ALL")).alias(f"{dimension}_id"),
    ]


def hierarchy_totals(panel: DataFrame) -> DataFrame:
    """Aggregate weekly units and revenue for every combination of location and product level.

    Daily rows are pre-aggregated by store, department and week, so the nine grouping sets
    expand only that much smaller table.
    """
    keys = [*_LOCATION_LEVELS.values(), *_PRODUCT_LEVELS.values(), "wm_yr_wk"]
    base_totals = (
        panel.filter(F.isnotnull("wm_yr_wk"))
        .groupBy(*keys)
        .agg(
            total("sales").alias("units"),
            total(F.col("sales") * F.col("sell_price")).alias("revenue"),
        )
    )
    level_pairs = product(
        (None, *_LOCATION_LEVELS.values()), (None, *_PRODUCT_LEVELS.values())
    )
    grouping_sets = [[*filter(None, pair), "wm_yr_wk"] for pair in level_pairs]
    totals = base_totals.groupingSets(grouping_sets, *keys).agg(
        *_level_and_id_columns("location", _LOCATION_LEVELS),
        *_level_and_id_columns("product", _PRODUCT_LEVELS),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    level_cols = ["location_level", "location_id", "product_level", "product_id"]
    return totals.select(*level_cols, "wm_yr_wk", "units", "revenue")
