"""Test demand and pricing reports against hand-computed results."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import demand, pricing
from shelfcast.operators.history import build_priced_history
from shelfcast.operators.wide import series_totals
from tests.support import day, frame, collect_sorted_rows, make_raw_inputs

TOTALS_SCHEMA = "cat_id string, date date, units int, known int, event_name_1 string, event_name_2 string"


def test_lowest_sales_days_breaks_ties_by_earliest_date(spark):
    rows = [
        ("C", day(n), units, 1, None, None)
        for n, units in ((3, 5), (2, 5), (1, 9), (4, 0))
    ]
    lowest_days_df = demand.lowest_sales_days(
        frame(spark, TOTALS_SCHEMA, rows), count=2
    )
    assert [(row.place, row.date) for row in lowest_days_df.collect()] == [
        (1, day(4)),
        (2, day(2)),
    ]


def test_weekday_means_are_in_weekday_order_and_weighted_by_observation_count(spark):
    saturdays = [("C", day(1), 10, 1, None, None), ("C", day(8), 0, 4, None, None)]
    report = demand.weekday_sales(frame(spark, TOTALS_SCHEMA, saturdays)).collect()
    day_names = [
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ]
    assert [row.day_name for row in report] == day_names
    assert [row.mean_sales for row in report] == [None] * 5 + [2.0, None]


def test_event_sales_are_ranked_descending_and_exclude_non_event_days(spark):
    events = [(None, 99, 1), ("unknown", 0, 0), ("b", 1, 1), ("a", 1, 1), ("top", 2, 1)]
    rows = [
        ("C", day(n), units, non_null_count, name, None)
        for n, (name, units, non_null_count) in enumerate(events)
    ]
    report = demand.event_sales(frame(spark, TOTALS_SCHEMA, rows)).collect()
    assert [(row.place, row.event_name_1) for row in report] == list(
        enumerate(["top", "a", "b", "unknown"], 1)
    )


def test_event_lift_includes_both_events_on_same_day(spark):
    rows = [
        ("C", day(1), 4, 2, None, None),
        ("C", day(2), 6, 1, "a", "b"),
        ("D", day(2), 6, 1, "a", "a"),
    ]
    lifts = collect_sorted_rows(
        demand.event_lift(frame(spark, TOTALS_SCHEMA, rows)),
        "event_name",
        "cat_id",
        "lift",
    )
    assert lifts == [("a", "C", 3.0), ("a", "D", None), ("b", "C", 3.0)]


def test_year_over_year_growth_compares_only_consecutive_years(spark):
    units_by_year = {2016: 0, 2017: 2, 2018: 3, 2020: 9}
    rows = [
        ("C", datetime.date(year, 3, 1), units, 1, None, None)
        for year, units in units_by_year.items()
    ]
    report_df = demand.monthly_seasonality(frame(spark, TOTALS_SCHEMA, rows))
    expected = [
        (2016, None, None),
        (2017, 0.0, None),
        (2018, 2.0, 1.5),
        (2020, None, None),
    ]
    assert (
        collect_sorted_rows(report_df, "year", "previous_year_mean", "growth_ratio")
        == expected
    )


def test_store_sales_are_ordered_by_rank(spark):
    totals_df = frame(
        spark,
        "store_id string, total_sales bigint",
        [("b", 1), ("a", 1), ("c", 3), ("c", 0)],
    )
    report = [tuple(row) for row in demand.store_sales(totals_df).collect()]
    assert report == [("c", 3, 2, 1.5, 1), ("a", 1, 1, 1.0, 2), ("b", 1, 1, 1.0, 3)]


def test_top_item_share_is_relative_to_total_store_sales(spark):
    totals_df = series_totals(
        make_raw_inputs(spark, {"A": [1], "B": [1], "C": [2]}).sales
    )
    top_items = collect_sorted_rows(
        demand.top_items_per_store(totals_df, count=2),
        "place",
        "item_id",
        "store_share",
    )
    assert top_items == [(1, "C", 0.5), (2, "A", 0.25)]


def test_constant_price_has_null_correlation_across_partitions(spark):
    panel_df = spark.range(1000, numPartitions=7).select(
        F.col("id").alias("sales"), F.lit(0.1).alias("sell_price")
    )
    matrix = collect_sorted_rows(pricing.correlation_matrix(panel_df))
    assert [row[2:] for row in matrix] == [(1000, 1.0)] + [(1000, None)] * 3


def test_correlation_uses_only_rows_with_both_values(spark):
    panel_df = frame(
        spark,
        "sales int, sell_price double",
        [(1, 4.0), (2, 2.0), (None, 9.0), (50, None)],
    )
    assert collect_sorted_rows(pricing.correlation_matrix(panel_df))[1] == (
        "sales",
        "sell_price",
        2,
        -1.0,
    )


def test_elasticity_ignores_differences_between_series(spark):
    # Within each series, doubling the price cuts sales by 75%, although the pricier item sells more.
    sales_by_item = {
        "cheap": [4] * 7 + [1] * 7,
        "dear": [400] * 7 + [100] * 7,
        "fixed": [1] * 7 + [9] * 7,
    }
    weekly_prices = {
        "cheap": (1.0, 2.0),
        "dear": (50.0, 100.0),
        "fixed": (math.pi, math.pi),
    }
    prices = [
        (item, *entry)
        for item, pair in weekly_prices.items()
        for entry in enumerate(pair, 1)
    ]
    observations_df = build_priced_history(
        make_raw_inputs(spark, sales_by_item, prices)
    ).cells()
    assert collect_sorted_rows(pricing.price_elasticity(observations_df)) == [
        ("DEPT", 3, 6, pytest.approx(-2))
    ]


def test_promotion_effect_compares_daily_sales_week_over_week(spark):
    inputs = make_raw_inputs(
        spark,
        {"A": [1] * 7 + [3] * 7 + [0]},
        [("A", 1, 2.0), ("A", 2, 1.0), ("A", 3, 2.0)],
    )
    assert collect_sorted_rows(
        pricing.promotion_effect(build_priced_history(inputs))
    ) == [
        ("CAT", "cut", 7, 7, 21, 3.0),
        ("CAT", "rise", 1, 3, 0, 0.0),
    ]
