"""Tests for stock policies, recommendations and lookups."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.functions import stock as policies
from shelfcast.functions.stock import Costs
from shelfcast.operators import recommendations, stock
from shelfcast.plans import stages
from shelfcast.queries import shared_sql
from shelfcast.queries.stock import empirical_safety_factor
from shelfcast.sources import schemas
from shelfcast.sources.parquet import write_table
from tests.support import day, frame, make_timestamp, collect_sorted_rows, run_sql


def forecasts(spark, *rows):
    """Build store S forecasts with sequential IDs from ``(item, day, predicted, stddev, price)``."""
    forecast_rows = [
        (forecast_id, "m", day(day_number), "S", item, 1, *values, make_timestamp(0))
        for forecast_id, (item, day_number, *values) in enumerate(rows)
    ]
    return frame(spark, schemas.DELIVERED_FORECASTS, forecast_rows)


@pytest.mark.parametrize(
    ("predicted", "spread", "expected"),
    [
        (10.0, 10.0, (27, 12, 26)),
        (3.75, None, (4, 4, 4)),
        (1.25, math.nan, (2, 2, 2)),
        (0.4, 0.0, (1, 0, 1)),
        (-2.0, 1.0, (2, 0, 0)),
        (None, 1.0, (None, None, None)),
        (math.nan, 1.0, (None, None, None)),
        (-math.inf, 1.0, (None, None, None)),
    ],
)
def test_stock_policies_return_expected_quantities(spark, predicted, spread, expected):
    input_df = frame(
        spark, "p double, s double, price double", [(predicted, spread, 1.0)]
    )
    quantities_df = input_df.select(
        policies.service_level_stock("p", "s"),
        policies.multiplier_stock("p"),
        policies.newsvendor_stock("p", "s", "price", Costs().safety_factor),
    )
    assert tuple(quantities_df.first()) == expected


def test_default_and_equal_cost_rates():
    assert Costs().critical_ratio == 0.9375
    assert Costs().safety_factor == 1.5341205443525459
    assert Costs(0.25, 0.25).safety_factor == 0


@pytest.mark.parametrize("rate", [0.0, -0.1, None, math.nan, math.inf])
def test_rates_must_be_positive(rate):
    with pytest.raises(ValueError, match="positive"):
        Costs(holding_cost_rate=rate)


@given(st.floats(0.001, 10), st.floats(0.001, 10), st.floats(0.001, 10))
def test_safety_factor_increases_with_stockout_cost(holding_rate, margin, increase):
    assert (
        Costs(holding_rate, margin + increase).safety_factor
        > Costs(holding_rate, margin).safety_factor
    )


def test_extreme_rates_have_finite_safety_factor():
    assert Costs(1e-18, 0.3).safety_factor == -Costs(0.3, 1e-18).safety_factor
    assert Costs(1e-18, 0.3).safety_factor == pytest.approx(8.62, abs=0.01)
    assert math.isfinite(Costs(1e-300, 1e300).safety_factor)


def test_compare_scenarios_handles_many_scenarios(spark):
    scenarios = [(f"even {n}", 0.1, 0.1) for n in range(10_001)] + [
        ("free", 1e-18, 0.3),
        ("bad", 0, 1),
    ]
    forecasts_df = forecasts(
        spark, ("A", 1, 9.0, 0.0, 1.0), ("A", 1, 2.5, 1.0, 1.0), ("B", 1, 1.0, 2.0, 1.0)
    )
    comparison_df = stock.compare_scenarios(
        forecasts_df, frame(spark, schemas.COST_SCENARIOS, scenarios)
    )
    outcome_counts_df = comparison_df.groupBy("planned_rows", "total_stock").count()
    assert collect_sorted_rows(outcome_counts_df) == [
        (None, None, 1),
        (2, 4, 10_001),
        (2, 12 + 19, 1),
    ]


def test_price_affects_plan_only_when_missing_or_zero(spark):
    prices = [1.0, 100.0, 0.0, None, math.nan]
    plan_df = stock.plan_inventory(
        forecasts(spark, *[("A", 1, 10.0, 10.0, price) for price in prices])
    )
    plan_values = [row[-3:] for row in collect_sorted_rows(plan_df)]
    assert plan_values == [(26, 0.938, 1.534)] * 2 + [(None, None, None)] * 3


def test_stock_is_clamped_to_zero_when_holding_cost_exceeds_stockout_cost(spark):
    plan_df = stock.plan_inventory(
        forecasts(spark, ("A", 1, 1.0, 2.0, 5.0)), Costs(0.30, 0.02)
    )
    assert collect_sorted_rows(plan_df, "safety_factor_z", "optimized_inventory") == [
        (-1.534, 0)
    ]


def test_recommendations_use_latest_record_even_when_stock_is_null(spark):
    plan_df = stock.plan_inventory(
        forecasts(
            spark,
            ("A", 2, 7.0, 0.0, 1.0),
            ("A", 2, 2.675, 800.0, 1.0),
            ("A", 1, 9.0, 0.0, 1.0),
            ("B", 1, 9.0, 0.0, 1.0),
            ("B", 2, 0.125, 0.0, 0.0),
        )
    )
    action = "El sistema recomienda mantener 1230 unidades en stock."
    assert collect_sorted_rows(
        recommendations.build_recommendations(plan_df.repartition(3))
    ) == [
        ("S", "A", "2020-01-05 00:00:00", 1.0, 2.68, 1230, action),
        ("S", "B", "2020-01-05 00:00:00", 1.0, 0.12, None, None),
    ]


def test_lookup_deduplicates_requests_and_flags_unknown_series(spark):
    recommendations_df = recommendations.build_recommendations(
        stock.plan_inventory(forecasts(spark, ("A", 1, 3.0, 0.0, 1.0)))
    )
    request_rows = [(1, "S", "A"), (1, "S", "A"), (2, "S", "a"), (3, None, "A")]
    requests_df = frame(
        spark, "request_id bigint, store_id string, item_id string", request_rows
    )
    result_df = recommendations.lookup_recommendations(requests_df, recommendations_df)
    expected = [(1, True, 3), (2, False, None), (3, False, None)]
    assert (
        collect_sorted_rows(
            result_df, "request_id", "found", "optimized_inventory_to_stock"
        )
        == expected
    )


def test_frequent_requests_threshold_is_inclusive(spark):
    items = ["hot"] * 2 + ["cold"] + [f"other {n}" for n in range(397)] + [None] * 50
    request_rows = [(request_id, "S", item) for request_id, item in enumerate(items)]
    requests_df = frame(
        spark,
        "request_id bigint, store_id string, item_id string",
        request_rows + [request_rows[2]] * 9,
    )
    assert collect_sorted_rows(recommendations.frequent_requests(requests_df)) == [
        ("S", "hot", 2, 400)
    ]


def test_planning_stages_report_missing_input_table_or_column(spark, tmp_path):
    forecast_path = str(tmp_path / "forecast")
    plan_path = str(tmp_path / "plan")
    with pytest.raises(FileNotFoundError, match="the forecast table"):
        stages.write_plan(spark, forecast_path, plan_path)
    write_table(forecasts(spark).drop("rolling_std_7"), forecast_path)
    with pytest.raises(schemas.SchemaError, match="rolling_std_7"):
        stages.write_plan(spark, forecast_path, plan_path)
    with pytest.raises(FileNotFoundError, match="the stock plan"):
        stages.write_recommendations(
            spark, plan_path, str(tmp_path / "recommendations")
        )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_empirical_safety_factor_approximates_critical_ratio_quantile(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    groups = run_sql(
        data_dir,
        f"""
        SELECT model_name, store_id, list_sort(list((sales - clipped) / rolling_std_7)) AS scores
        FROM ({shared_sql.LATEST_RUNS}) WHERE sales - clipped IS NOT NULL AND rolling_std_7 > 0
        GROUP BY ALL ORDER BY ALL
        """,
    ).to_pylist()
    for group, actual_row in zip(
        groups,
        collect_sorted_rows(empirical_safety_factor(spark, data_dir)),
        strict=True,
    ):
        count = len(group["scores"])
        assert actual_row[:3] == (group["model_name"], group["store_id"], count)
        ranks = np.flatnonzero(np.array(group["scores"]) == actual_row[3]) + 1
        assert np.abs(ranks - 0.9375 * count).min() <= 0.005 * count + 1
