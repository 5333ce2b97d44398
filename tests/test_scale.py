"""Tests that physical plans scale to large inputs and that skewed keys are salted correctly."""

import re
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelfcast.models import binning
from shelfcast.models.base import MAX_BATCH_BYTES_KEY
from shelfcast.operators import exports, features, history, joins
from shelfcast.operators.history import build_priced_history, tasks_for
from shelfcast.operators.panel import build_panel, explode_history
from shelfcast.operators.ranking import get_latest_records, add_row_number_distributed
from shelfcast.operators.split import holdout_rows, split_by_time
from shelfcast.operators.stock import plan_inventory
from shelfcast.plans import stages
from shelfcast.plans.prices import RepricedPanel
from shelfcast.queries import demand, feeds_sql, forecasts, quality
from shelfcast.sources import bucketed
from shelfcast.sources.parquet import write_table
from shelfcast.sources.tables import RetailTables
from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    settings,
    make_raw_inputs,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE so Spark plans as it would for large inputs."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, spark_conf):
        yield


@pytest.fixture
def tables(spark, sample_dir):
    return RetailTables(spark, sample_dir)


def count_shuffles_after_unpivot(df) -> int:
    """Count the shuffles downstream of the posexplode that unpivots series into daily rows."""
    return len(
        re.findall(
            r"\bExchange ", get_physical_plan(df).split("Generate posexplode")[0]
        )
    )


def test_panel_and_features_are_built_without_shuffling_daily_rows(tables):
    for result_df in (
        build_panel(tables.raw_inputs()),
        features.build_features(tables.raw_inputs()),
    ):
        assert count_shuffles_after_unpivot(result_df) == 0
        assert not re.search(
            "Window|Python|Cartesian|NestedLoop", get_physical_plan(result_df)
        )
        assert get_physical_plan(result_df).count("BroadcastExchange") == 1


def test_price_gaps_reuse_series_partitioning(spark, sample_dir):
    assert count_shuffles_after_unpivot(quality.price_gaps(spark, sample_dir)) == 0


def test_series_coverage_avoids_explode_and_post_join_shuffle(spark, sample_dir):
    plan = get_physical_plan(quality.series_coverage(spark, sample_dir))
    assert "posexplode" not in plan
    assert "Exchange" not in plan.split("SortMergeJoin")[0]


def test_state_and_week_filters_are_pushed_down(spark, tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 500}):
        plan = get_physical_plan(build_panel(tables.raw_inputs(), "CA"))
    for pushed_filter in (
        "EqualTo(state_id,CA)",
        "StringStartsWith(store_id,CA)",
        "In(wm_yr_wk",
    ):
        assert pushed_filter in plan


@pytest.mark.parametrize(
    ("sold", "weeks", "last"), [(200, 29, 200), (150, 29, 150), (200, 13, 91)]
)
def test_holdout_scans_only_holdout_and_lookback_columns(
    spark, tmp_path, sold, weeks, last
):
    units = [
        day_number % 5 if day_number <= sold else None for day_number in range(1, 201)
    ]
    inputs = make_raw_inputs(
        spark, {"A": units}, [("A", week, 2.0) for week in range(1, weeks + 1)]
    )
    inputs = inputs._replace(sales=write_table(inputs.sales, str(tmp_path)))
    holdout_df = holdout_rows(inputs)
    labelled_df = features.labelled_days(build_priced_history(inputs))
    assert_same_table(holdout_df, split_by_time(labelled_df).holdout)
    with settings(spark, {"spark.sql.debug.maxToStringFields": 500}):
        (scanned_columns,) = re.findall(
            r"FileScan parquet \[(.*?)]", get_physical_plan(holdout_df)
        )
    assert [*map(int, re.findall(r"\bd_(\d+)", scanned_columns))] == [
        *range(last - 56, last + 1)
    ]


def test_repricing_does_not_shuffle_or_sort_panel(spark, tables, tmp_path):
    panel = RepricedPanel(spark, str(tmp_path))
    panel.initialize(tables.raw_inputs())
    panel.reprice(tables.price_changes().filter("change_id % 2 = 0"))
    for result_df in (panel.moved_by(tables.price_changes()), panel.read()):
        plan_above_scan, _ = get_physical_plan(result_df).split("Bucketed: true")
        assert "Exchange" not in plan_above_scan and "Sort " not in plan_above_scan


def test_daily_sales_prunes_item_id_and_aggregates_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(demand.daily_sales(spark, sample_dir))
    assert "item_id" not in plan
    assert (
        "partial_sum" in plan.split("Generate posexplode")[0].rsplit("Exchange", 1)[1]
    )


def test_all_windows_share_one_shuffle_and_sort(tables):
    plan = get_physical_plan(features.add_features(tables.forecasts()))
    assert re.findall(r"\b(Window|Sort|Exchange) ", plan) == [
        "Window",
        "Sort",
        "Exchange",
    ]


def test_bucketed_panel_needs_no_shuffle_in_new_session(spark, awkward, tmp_path):
    path = str(tmp_path / "the planner's panel")
    stages.write_panel(awkward.raw_inputs(), path, state="CAV")
    stages.write_panel(awkward.raw_inputs(), path)
    features_df = features.add_features(stages.read_panel(spark.newSession(), path))
    assert "Exchange" not in get_physical_plan(features_df)
    assert_same_table(features_df, features.add_features(spark.read.parquet(path)))
    assert_same_table(spark.read.parquet(path), build_panel(awkward.raw_inputs()))
    assert spark.catalog.listTables() == []
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_read_panel_falls_back_to_parquet_when_table_registration_fails(
    spark, awkward, tmp_path
):
    panel_df = stages.write_panel(awkward.raw_inputs(), str(tmp_path))
    restricted_session = spark.newSession()
    restricted_session.sql = Mock(side_effect=AnalysisException("permission denied"))
    assert_same_table(stages.read_panel(restricted_session, str(tmp_path)), panel_df)


def test_feature_codegen_stays_below_jit_method_size_limit(tables, capsys):
    inputs = tables.raw_inputs()
    features.labelled_days(build_priced_history(inputs)).explain("codegen")
    features.build_features(inputs).explain("codegen")
    features.fully_complete_rows(features.build_features(inputs)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_stock_planning_needs_no_shuffle_or_python_udf(tables):
    assert not re.search(
        "Exchange|Python", get_physical_plan(plan_inventory(tables.forecasts()))
    )


def test_get_latest_records_applies_map_side_window_group_limit(tables):
    plan = get_physical_plan(
        get_latest_records(tables.forecasts(), ["store_id"], ["forecast_id"])
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan.split("Exchange")[1])


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_salted_join_distributes_hot_key_and_matches_left_join(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    join_key = F.when(F.col("id") % 2 == 0, "hot").when(
        F.col("id") % 10 > 1, F.col("id").cast("string")
    )
    skewed_df = spark.range(8000).withColumn("key", join_key)
    lookup_df = spark.range(3000).selectExpr(
        "if(id < 2, 'hot', string(id)) AS key", "id AS value"
    )
    joined_df = joins.salted_left_join(
        skewed_df, lookup_df, ["key"], spread_by=["id"], rows_per_salt=100
    )
    assert_same_table(joined_df, skewed_df.join(lookup_df, "key", "left"))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_salted_csv_ingest_matches_reference_sql(awkward, monkeypatch):
    monkeypatch.setattr(exports, "LINES_PER_SALT", 2)
    validated_df = exports.validate_lines(awkward.export_lines())
    assert "_salt" in get_physical_plan(validated_df)
    for result_df, sql in (
        (exports.extract_valid_sales(validated_df), feeds_sql.CSV_INGEST),
        (exports.extract_rejected_lines(validated_df), feeds_sql.CSV_REJECTS),
    ):
        assert_same_table(result_df, run_sql(awkward.folder, sql))


def test_row_numbers_are_consecutive_across_partitions(spark):
    scores_df = spark.range(2000, numPartitions=5).withColumn(
        "score", F.xxhash64("id") % 3
    )
    numbered_rows = collect_sorted_rows(
        add_row_number_distributed(scores_df, F.desc("score"), "id"),
        "place",
        "score",
        "id",
    )
    sorted_rows = sorted(
        collect_sorted_rows(scores_df, "score", "id"), key=lambda row: (-row[0], row[1])
    )
    assert numbered_rows == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 1)
    ]


def test_panel_partitioning_matches_buckets_regardless_of_shuffle_partitions(spark):
    inputs = make_raw_inputs(spark, {"A": [1] * 14, "B": [2] * 14})
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism + 5
    )
    try:
        priced_history = build_priced_history(inputs)
        panel_df = explode_history(priced_history, inputs.calendar)
        repartitioned_df = panel_df.repartition(
            priced_history.partitions, "store_id", "item_id"
        )
        assert count_shuffles_after_unpivot(repartitioned_df) == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_panel_write_shuffles_use_at_least_one_partition_per_bucket(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr(history, "tasks_for", lambda *_: 11)
    monkeypatch.setattr(bucketed, "table_writer", Mock(wraps=bucketed.table_writer))
    original_opened, plans = bucketed._opened, []

    def capture_plan_and_open(*args):
        plans.append(get_physical_plan(bucketed.table_writer.call_args.args[0]))
        return original_opened(*args)

    monkeypatch.setattr(bucketed, "_opened", capture_plan_and_open)
    inputs = make_raw_inputs(session, {"A": [1] * 14, "B": [2] * 14})
    assert stages.write_panel(inputs, str(tmp_path)).count() == 28
    assert re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plans[0]) == [
        "11",
        "11",
    ]
    assert session.conf.get("spark.sql.shuffle.partitions") == "2"


@pytest.mark.parametrize("cells", [10**8, 10**10])
def test_panel_bucket_fits_in_512_mib_of_sort_memory(spark, cells):
    row_bytes = 350
    assert cells / tasks_for(spark, cells) * row_bytes < 2**29


def test_hierarchy_forecast_error_does_not_shuffle_by_item_and_date(spark, awkward_dir):
    plan = get_physical_plan(forecasts.hierarchy_forecast_error(spark, awkward_dir))
    shuffles = re.findall(r"Exchange hashpartitioning\(.*", plan)
    assert shuffles and not [
        shuffle for shuffle in shuffles if "item_id" in shuffle and "date#" in shuffle
    ]


def test_model_versions_in_one_run_reuse_binned_rows(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(binning, "BinnedRows", Mock(wraps=binning.BinnedRows))
    versions_df = forecasts.model_versioning(
        spark, awkward_dir, trees=1, rounds=1, max_depth=1
    )
    assert collect_sorted_rows(versions_df, "version", "model") == [
        (1, "random_forest"),
        (2, "boosted_trees"),
    ]
    assert binning.BinnedRows.call_count == 1
