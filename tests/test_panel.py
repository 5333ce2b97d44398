"""Tests for unpivoting the wide sales table and joining the calendar and prices."""

import math

import pytest
from pyspark.sql import functions as F

from shelfcast.columns import ID_COLUMNS
from shelfcast.operators.panel import build_panel, preview_panel
from shelfcast.operators.wide import filter_inputs_by_state, melt_sales, series_totals
from shelfcast.sources.schemas import SchemaError
from tests.support import assert_same_table, day, collect_sorted_rows, make_raw_inputs


def test_melt_preserves_zeros_and_nulls(spark):
    sales_df = make_raw_inputs(spark, {"A": [0, None, 40_000], "B": [1, 0, 0]}).sales
    melted_rows = collect_sorted_rows(melt_sales(sales_df), "item_id", "d", "sales")
    assert len(melted_rows) == 6
    assert melted_rows[:3] == [
        ("A", "d_1", 0),
        ("A", "d_2", None),
        ("A", "d_3", 40_000),
    ]


def test_series_totals_do_not_overflow(spark):
    sales_df = make_raw_inputs(
        spark, {"A": [2**31 - 1, None, 2**31 - 1], "B": [None] * 3}
    ).sales
    assert collect_sorted_rows(series_totals(sales_df), "item_id", "total_sales") == [
        ("A", 2**32 - 2),
        ("B", 0),
    ]


def test_price_applies_only_to_matching_week(spark):
    prices = [
        ("A", 1, 3.0),
        ("A", 1, 3.0),
        ("A", 3, 0.0),
        ("A", 4, math.nan),
        ("A", 4, math.nan),
    ]
    panel_df = build_panel(
        make_raw_inputs(spark, {"A": [1] * 28}, [*prices, ("a", 2, 9.0)])
    )
    daily_prices = [
        price for _, price in collect_sorted_rows(panel_df, "date", "sell_price")
    ]
    assert daily_prices == [3.0] * 7 + [None] * 7 + [0.0] * 7 + [None] * 7


def test_conflicting_weekly_prices_raise_instead_of_duplicating_sales(spark):
    inputs = make_raw_inputs(spark, {"A": [1]}, [("A", 1, 3.0), ("A", 1, 4.0)])
    with pytest.raises(Exception, match="different rows for one week of CA_1, A"):
        build_panel(inputs).collect()


def test_duplicate_calendar_day_raises(spark):
    inputs = make_raw_inputs(spark, {"A": [1, 2, 3]})
    calendar_df = inputs.calendar.filter("d = 'd_1'")
    with pytest.raises(ValueError, match="more than once"):
        build_panel(inputs._replace(calendar=calendar_df.union(calendar_df)))


def test_extra_columns_pass_through_and_string_dates_are_parsed(spark):
    sales_df, calendar_df, prices_df = inputs = make_raw_inputs(spark, {"A": [5]})
    calendar_df = calendar_df.withColumns(
        {"date": F.col("date").cast("string"), "sky.am": F.lit("wet")}
    )
    panel_df = build_panel(
        inputs._make(
            [sales_df, calendar_df, prices_df.withColumn("promo", F.lit(True))]
        )
    )
    assert panel_df.columns[6:] == [
        "d",
        "sales",
        "date",
        "wm_yr_wk",
        "sky.am",
        "sell_price",
        "promo",
    ]
    assert panel_df.first()[6:] == ("d_1", 5, day(1), 1, "wet", 2.0, True)


@pytest.mark.parametrize(
    ("table", "column"),
    [("sales", "cat_id"), ("calendar", "wm_yr_wk"), ("prices", "sell_price")],
)
def test_schema_error_reports_missing_required_column(spark, table, column):
    inputs = make_raw_inputs(spark, {"A": [5]})
    with pytest.raises(SchemaError, match=column):
        build_panel(inputs._replace(**{table: getattr(inputs, table).drop(column)}))


def test_panel_is_empty_without_day_columns_or_series(spark):
    inputs = make_raw_inputs(spark, {"A": [5]})
    assert (
        build_panel(inputs._replace(sales=inputs.sales.select(*ID_COLUMNS))).collect()
        == []
    )
    assert build_panel(inputs, state="TX").collect() == []


def test_state_filter_matches_sales_exactly_and_prices_by_prefix(awkward):
    inputs = awkward.raw_inputs()
    filtered_inputs = filter_inputs_by_state(inputs, "CA")
    assert set(collect_sorted_rows(filtered_inputs.sales, "state_id")) == {("CA",)}
    priced_stores = {
        store for (store,) in collect_sorted_rows(filtered_inputs.prices, "store_id")
    }
    assert priced_stores == {"CA_1", "CA_1 ", "CA_2", "CAV_1"}
    assert (
        filter_inputs_by_state(inputs, "")
        == filter_inputs_by_state(inputs, None)
        == inputs
    )


def test_panel_is_independent_of_column_and_row_order(awkward):
    inputs = awkward.raw_inputs()
    reversed_columns = [f"`{name}`" for name in reversed(inputs.sales.columns)]
    reordered_inputs = inputs._replace(
        sales=inputs.sales.select(*reversed_columns).repartition(5)
    )
    assert_same_table(build_panel(reordered_inputs), build_panel(inputs))


def test_preview_spans_multiple_series(spark):
    preview_df = preview_panel(
        make_raw_inputs(spark, {item: [1, 2] for item in "gfedcbaZ"})
    )
    assert [(row.place, row.item_id, row.d) for row in preview_df.collect()] == [
        (1, "Z", "d_1"),
        (2, "Z", "d_2"),
        (3, "a", "d_1"),
        (4, "a", "d_2"),
        (5, "b", "d_1"),
    ]
