"""Test jobs against hand-computed results on synthetic data with three series and three days."""

import math

import pytest

from shelfcast.cli import get_available_jobs
from shelfcast.sources import schemas
from tests.support import day, frame, make_timestamp, collect_sorted_rows

EVENT_COLUMNS = {"event_name_1": "string"}
DAY_COLUMNS = dict.fromkeys(("d_1", "d_2", "d_3"), "int")

TABLES = {
    "sales_wide": (
        schemas.SALES_IDS | DAY_COLUMNS,
        [
            ("1", "milk", "DAIRY", "FOOD", "CA_1", "CA", 2, 4, 6),
            ("2", "soap", "BATH", "HOME", "CA_1", "CA", 0, None, 1),
            ("3", "milk", "DAIRY", "FOOD", "TX_1", "TX", 0, 0, 5),
        ],
    ),
    "retail_calendar": (
        schemas.CALENDAR_KEYS | EVENT_COLUMNS,
        [(f"d_{n}", day(n), n, "Fair" if n == 2 else None) for n in range(1, 7)],
    ),
    "sell_prices": (
        schemas.PRICES,
        [("CA_1", "milk", week, 4.0 - week) for week in (1, 2, 3, 3)]
        + [("TX_1", "tea", 1, 9.0)],
    ),
    "sales_feed": (
        schemas.SALES_FEED,
        [
            (1, "CA_1", "milk", day(5), 7, make_timestamp(2), None),
            (2, "CA_1", "milk", day(5), 3, make_timestamp(1), None),
            (3, "CA_1", "soap", day(3), 9, make_timestamp(1), None),
        ],
    ),
    # The second row is a rerun of the first. Forecast errors: +2, -3 and -1 for "a"; -1 for "b".
    "outside_forecasts": (
        schemas.DELIVERED_FORECASTS,
        [
            (1, "a", day(4), "CA_1", "milk", 3, 50.0, 1.0, 2.0, make_timestamp(0)),
            (2, "a", day(4), "CA_1", "milk", 3, 5.0, 1.0, 2.0, make_timestamp(0)),
            (3, "a", day(5), "CA_1", "milk", 13, 10.0, 0.0, 2.0, make_timestamp(0)),
            (4, "b", day(4), "CA_1", "milk", 3, 2.0, 2.0, 10.0, make_timestamp(0)),
            (5, "a", day(4), "TX_1", "tea", 1, -4.0, 1.0, 0.0, make_timestamp(0)),
            (6, "b", day(4), "TX_1", "tea", 1, math.nan, 1.0, 1.0, make_timestamp(0)),
        ],
    ),
    "stock_requests": (
        schemas.STOCK_REQUESTS,
        [
            (1, "CA_1", "milk", make_timestamp(0.1), None),
            (2, "CA_1", "milk", make_timestamp(0.5), None),
            (2, "CA_1", "milk", make_timestamp(0.5), None),
            (3, "CA_1", "soap", make_timestamp(0.9), None),
            (4, None, "milk", make_timestamp(1), None),
        ],
    ),
    "cost_scenarios": (
        schemas.COST_SCENARIOS,
        [("even", 0.1, 0.1), ("usual", 0.02, 0.3)],
    ),
}

# For larger outputs, check only a subset: job name -> (filter condition, expected rows).
EXPECTED_SUBSETS = {
    "hierarchy_totals": (
        "wm_yr_wk = 3 AND location_level != 'store' AND product_level != 'department'",
        [
            ("all", "ALL", "all", "ALL", 3, 12, 6.0),
            ("all", "ALL", "category", "FOOD", 3, 11, 6.0),
            ("all", "ALL", "category", "HOME", 3, 1, 0.0),
            ("state", "CA", "all", "ALL", 3, 7, 6.0),
            ("state", "CA", "category", "FOOD", 3, 6, 6.0),
            ("state", "CA", "category", "HOME", 3, 1, 0.0),
            ("state", "TX", "all", "ALL", 3, 5, 0.0),
            ("state", "TX", "category", "FOOD", 3, 5, 0.0),
        ],
    ),
    "demand_report": (
        "section != 'lowest_days' AND value IS NOT NULL",
        [
            ("category", "FOOD", 17.0),
            ("category", "HOME", 1.0),
            ("daily", "2020-01-04", 2.0),
            ("daily", "2020-01-05", 4.0),
            ("daily", "2020-01-06", 12.0),
            ("event", "Fair", 2.0),
            ("price_correlation", "all", -1.0),
            ("store", "CA_1", 13.0),
            ("store", "TX_1", 5.0),
            ("weekday", "Monday", 4.0),
            ("weekday", "Saturday", 2 / 3),
            ("weekday", "Sunday", 2.0),
            ("zero_ratio", "all", 1 / 3),
        ],
    ),
    "table_profile": (
        "column_name IN ('d_3', 'sell_price')",
        [
            ("sales_wide", "d_3", "int", 3, 9),
            ("sell_prices", "sell_price", "double", 5, 4),
        ],
    ),
    # Milk sales in CA_1 change by 2 units from one day to the next.
    "hierarchy_forecast_error": (
        "location_level = 'state' AND product_level = 'category'",
        [
            ("a", "state", "category", 1, math.sqrt(6.5) / 2),
            ("b", "state", "category", 1, 0.5),
        ],
    ),
}


def write_tables(spark, data_dir, tables: dict) -> str:
    for name, (schema, rows) in tables.items():
        frame(spark, schema, rows).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def approx_rows(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in rows
    ]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_tables(spark, tmp_path_factory.mktemp("by-hand"), TABLES)
    return lambda name: get_available_jobs()[name](spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED_SUBSETS)
def test_filtered_output_matches_expected_rows(run, name):
    condition, expected = EXPECTED_SUBSETS[name]
    assert collect_sorted_rows(run(name).filter(condition)) == approx_rows(expected)


def test_requests_are_counted_per_hour(run):
    hourly_rows = (
        run("stream_lookup_traffic").orderBy("hour_start").toArrow().to_pylist()
    )
    assert [tuple(row.values()) for row in hourly_rows] == [
        (make_timestamp(0), 3, 1, 1),
        (make_timestamp(1), 1, 1, 0),
    ]


def test_fully_complete_rows_require_event_and_full_lookback(spark, tmp_path):
    day_numbers = range(1, 32)
    calendar_rows = [
        (f"d_{n}", day(n), 1, "Fair" if n in (28, 30) else None) for n in day_numbers
    ]
    sales_schema = schemas.SALES_IDS | {f"d_{n}": "int" for n in day_numbers}
    tables = {
        "sales_wide": (
            sales_schema,
            [("1", "milk", "DAIRY", "FOOD", "CA_1", "CA", *day_numbers)],
        ),
        "retail_calendar": (schemas.CALENDAR_KEYS | EVENT_COLUMNS, calendar_rows),
        "sell_prices": (schemas.PRICES, [("CA_1", "milk", 1, 2.0)]),
    }
    result_df = get_available_jobs()["fully_complete_rows"](
        spark, write_tables(spark, tmp_path, tables)
    )
    expected_features = (29.0, 23.0, 2.0, 26.0, math.sqrt(28 / 6), 2.0, 2, 6, 1)
    assert collect_sorted_rows(result_df) == approx_rows(
        [("CA_1", "milk", day(30), 30, *expected_features)]
    )
