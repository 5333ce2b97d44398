"""Tests for data profiling, type narrowing, panel validation and sketch-based estimates."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.columns import MODEL_FEATURES
from shelfcast.operators import coverage, profiling
from shelfcast.operators.history import build_priced_history
from shelfcast.operators.panel import build_panel
from shelfcast.operators.validation import validate_panel
from shelfcast.queries import panel, quality, shared_sql
from shelfcast.sources.schemas import SchemaError
from tests.support import day, frame, collect_sorted_rows, run_sql, make_raw_inputs


def test_categorical_columns_require_fewer_than_500_distinct_values(spark):
    df = spark.range(1000).selectExpr(
        "string(id % 499) AS few",
        "string(id % 500) AS many",
        "string(NULL) AS none",
        "id",
    )
    expected = [("few", True, 499), ("many", False, None), ("none", True, 0)]
    assert collect_sorted_rows(profiling.categorical_columns(df)) == expected


def test_null_counts_include_nan_but_not_blanks_or_infinity(spark):
    df = frame(
        spark, "x double, s string", [(math.nan, ""), (None, " "), (math.inf, None)]
    )
    assert collect_sorted_rows(profiling.null_counts(df)) == [("s", 3, 1), ("x", 3, 2)]
    assert collect_sorted_rows(profiling.null_counts(df.limit(0))) == [
        ("s", 0, 0),
        ("x", 0, 0),
    ]


def test_duplicate_count_excludes_first_occurrence_and_distinguishes_null_from_nan(
    spark,
):
    df = frame(
        spark,
        "s string, x double",
        [("a", None)] * 3 + [("a", math.nan)] * 2 + [("A", None)],
    )
    assert collect_sorted_rows(profiling.duplicate_rows(df)) == [(6, 3)]
    assert profiling.count_unexpected_duplicates(df, key=["s"]) == 3


def test_rows_matching_only_on_key_are_not_duplicates(spark):
    df = frame(spark, "key int, a int, b int", [(1, 1, None), (1, None, 1)])
    assert profiling.count_unexpected_duplicates(df, key=["key"]) == 0


def test_validation_reports_every_failed_check(awkward):
    valid_df = build_panel(awkward.raw_inputs()).where(
        "item_id IN ('steady', 'never sold') AND date IS NOT NULL"
    )
    assert validate_panel(valid_df).where("NOT passed").isEmpty()
    null_sales_df = valid_df.where("item_id = 'steady' AND d = 'd_1'").withColumn(
        "sales", F.lit(None).cast("int")
    )
    failed_checks_df = validate_panel(
        valid_df.union(null_sales_df).union(null_sales_df)
    ).where("NOT passed")
    expected = [("duplicate_rows", 1), ("max_series_rows", 101), ("nulls:sales", 2)]
    assert collect_sorted_rows(failed_checks_df, "metric", "count_value") == expected


def test_validation_rejects_wrong_column_type(awkward):
    with pytest.raises(SchemaError, match="sales is double instead of int"):
        validate_panel(
            build_panel(awkward.raw_inputs()).withColumn("sales", F.lit(1.0))
        )


def test_null_ends_run_of_zeros(spark):
    sales_by_item = {
        "A": [0, 0, None, 0, 0, 1, 0],
        "B": [1, -1, 1, 1, 0, 0, 0],
        "C": [1] * 7,
    }
    coverage_df = coverage.compute_series_coverage(
        build_priced_history(make_raw_inputs(spark, sales_by_item))
    )
    assert collect_sorted_rows(coverage_df, "item_id", "longest_zero_run") == [
        ("A", 2),
        ("B", 3),
        ("C", 0),
    ]


def test_price_gaps_include_both_ends_and_exclude_zero_prices(spark):
    inputs = make_raw_inputs(
        spark, {"A": [1] * 24}, [("A", 2, 0.0), ("A", 3, math.inf)]
    )
    gaps = [
        row[2:]
        for row in collect_sorted_rows(
            coverage.find_price_gaps(build_priced_history(inputs))
        )
    ]
    assert gaps == [(day(1), day(7), 7, 7), (day(15), day(24), 10, 10)]


def test_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "id", "string(id % 700) AS s", "double('NaN') AS x"
    )
    base_profile = collect_sorted_rows(profiling.approx_cardinality(df))
    assert base_profile == [
        ("id", 200_000, pytest.approx(200_000, rel=0.02)),
        ("s", 200_000, pytest.approx(700, abs=2)),
        ("x", 0, 0),
    ]
    duplicated_profile = collect_sorted_rows(
        profiling.approx_cardinality(df.union(df).repartition(9))
    )
    assert duplicated_profile == [
        (name, 2 * non_null_count, estimate)
        for name, non_null_count, estimate in base_profile
    ]


def test_cardinality_estimates_match_exact_counts(spark, awkward_dir):
    profile = collect_sorted_rows(quality.approx_cardinality(spark, awkward_dir))
    assert len(profile) == 16
    for table, column, non_null_count, estimate in profile:
        sql = f"SELECT count(*) AS n, count(DISTINCT {column}) AS k FROM {table}"
        (exact,) = run_sql(
            awkward_dir, f"{sql} WHERE {column}::VARCHAR <> 'nan'"
        ).to_pylist()
        assert (non_null_count, estimate) == (
            exact["n"],
            pytest.approx(exact["k"], rel=0.02),
        )


def test_quantile_bin_edges_are_within_rank_tolerance(spark, sample_dir):
    train = run_sql(sample_dir, f"FROM ({shared_sql.SPLIT_ROWS}) WHERE split = 'train'")
    edges = panel.feature_quantiles(spark, sample_dir).toPandas().sort_values("edge_no")
    row_count = train.num_rows
    tolerance = 0.001 * train.num_rows + 1
    assert set(edges.row_count) == {row_count}
    for name in MODEL_FEATURES:
        values = np.sort(train[name].to_numpy())
        feature_edges = edges[edges.feature == name]
        assert list(feature_edges.edge_no) == list(range(1, 256))
        assert (
            feature_edges.edge_value.is_monotonic_increasing
            and feature_edges.edge_value.isin(values).all()
        )
        expected_ranks = feature_edges.edge_no / 256 * row_count
        assert (
            np.searchsorted(values, feature_edges.edge_value, "left") + 1
            <= expected_ranks + tolerance
        ).all()
        assert (
            np.searchsorted(values, feature_edges.edge_value, "right")
            >= expected_ranks - tolerance
        ).all()
