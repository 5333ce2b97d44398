"""Tests for merges into stored tables: batching, ordering, idempotency and failure recovery."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from shelfcast.operators.features import build_features
from shelfcast.operators.panel import build_panel
from shelfcast.plans import intake
from shelfcast.plans.backfill import PanelBackfill, PanelPartition
from shelfcast.plans.prices import PriceTable, RepricedPanel
from shelfcast.plans.sales_history import SalesHistory
from shelfcast.plans.stages import write_panel
from shelfcast.queries import feeds_sql, shared_sql
from shelfcast.sources import schemas
from tests.support import (
    assert_same_table,
    get_parquet_mtimes,
    day,
    frame,
    make_timestamp,
    collect_sorted_rows,
    run_sql,
    make_raw_inputs,
    count_parquet_rows,
)


def create_daily_counts_df(spark, *rows):
    return frame(spark, "date date, n int", rows)


def test_reading_uninitialized_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SalesHistory(spark, str(tmp_path)).read()


def test_out_of_order_update_does_not_restore_deleted_price(spark, tmp_path):
    def make_price_change(change_id, price, is_deleted, hour):
        return frame(
            spark,
            schemas.PRICE_CHANGES,
            [(change_id, "S", "A", 1, price, is_deleted, make_timestamp(hour))],
        )

    price_table = PriceTable(spark, str(tmp_path))
    price_table.initialize(frame(spark, schemas.PRICES, [("S", "A", 1, 2.0)]))
    price_table.merge(make_price_change(1, 5.0, True, hour=9))
    price_table.merge(make_price_change(2, 3.0, False, hour=8))
    assert price_table.read().isEmpty()
    price_table.merge(make_price_change(3, 4.0, False, hour=9))
    price_table.merge(make_price_change(1, 5.0, True, hour=9))
    assert collect_sorted_rows(price_table.read()) == [("S", "A", 1, 4.0, 3)]


def test_repricing_matches_full_rebuild_and_is_idempotent(spark, awkward, tmp_path):
    inputs = awkward.raw_inputs()
    panel = RepricedPanel(spark, str(tmp_path))
    panel.initialize(inputs)
    assert not panel.reprice(
        awkward.price_changes().filter("change_id % 2 = 0")
    ).isEmpty()
    assert not panel.reprice(awkward.price_changes()).isEmpty()
    merged_prices_df = spark.createDataFrame(
        run_sql(awkward.folder, feeds_sql.PRICE_UPSERT)
    )
    assert_same_table(
        panel.read(),
        build_panel(inputs._replace(prices=merged_prices_df.drop("change_id"))),
    )

    mtimes_before = get_parquet_mtimes(tmp_path)
    assert panel.reprice(awkward.price_changes()).isEmpty()
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_small_price_update_writes_only_changed_prices(spark, tmp_path):
    inputs = make_raw_inputs(
        spark, {f"I{item_number}": [1] * 70 for item_number in range(200)}
    )
    change_rows = [
        (n, "CA_1", f"I{10 * n}", n % 10 + 1, 9.0, False, make_timestamp(0))
        for n in range(20)
    ]
    changes_df = frame(spark, schemas.PRICE_CHANGES, change_rows * 2)
    price_table = PriceTable(spark, f"{tmp_path}/book")
    panel = RepricedPanel(spark, f"{tmp_path}/panel")
    price_table.initialize(inputs.prices)
    panel.initialize(inputs)
    assert (
        count_parquet_rows(tmp_path / "book"),
        count_parquet_rows(tmp_path / "panel"),
    ) == (2000, 14_000)

    price_table.merge(changes_df)
    assert panel.reprice(changes_df).count() == 140
    assert (
        count_parquet_rows(tmp_path / "book"),
        count_parquet_rows(tmp_path / "panel"),
    ) == (2020, 14_020)
    assert collect_sorted_rows(price_table.read().groupBy("sell_price").count()) == [
        (2.0, 1980),
        (9.0, 20),
    ]
    assert collect_sorted_rows(panel.read().groupBy("sell_price").count()) == [
        (2.0, 13_860),
        (9.0, 140),
    ]


def test_panel_compaction_recovers_after_interruption(spark, tmp_path, monkeypatch):
    panel = RepricedPanel(spark, str(tmp_path))
    panel.initialize(make_raw_inputs(spark, {"A": [1] * 14, "B": [1] * 14}))
    original_path = panel.panel_path
    change_rows = [
        (1, "CA_1", "A", 1, 9.0, False, make_timestamp(0)),
        (2, "CA_1", "B", 2, 5.0, True, make_timestamp(0)),
    ]
    changes_df = frame(spark, schemas.PRICE_CHANGES, change_rows)
    expected = [(None, 7), (2.0, 14), (9.0, 7)]

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(panel.corrections.table, "overwrite", raise_interrupted)
        panel.reprice(changes_df)
    assert collect_sorted_rows(panel.read().groupBy("sell_price").count()) == expected
    assert panel.superseded() == [original_path]

    panel.fold()
    assert panel.corrections.read().isEmpty()
    assert (
        collect_sorted_rows(
            spark.read.parquet(panel.panel_path).groupBy("sell_price").count()
        )
        == expected
    )
    assert panel.reprice(changes_df).isEmpty()


def test_price_table_rejects_conflicting_prices(spark, tmp_path):
    prices_df = frame(spark, schemas.PRICES, [("S", "A", 1, 2.0), ("S", "A", 1, None)])
    with pytest.raises(Exception, match="different rows for one week of S, A"):
        PriceTable(spark, str(tmp_path)).initialize(prices_df)


def test_resumed_backfill_writes_only_missing_partitions(awkward, tmp_path):
    interrupted_backfill = PanelBackfill(awkward.raw_inputs(), str(tmp_path))
    january_partition = PanelPartition("CA", day(1).replace(day=1))
    interrupted_backfill.write([january_partition])
    january_mtimes = get_parquet_mtimes(tmp_path)

    resumed_backfill = PanelBackfill(awkward.raw_inputs(), str(tmp_path))
    assert resumed_backfill.finished() == {january_partition}
    resumed_backfill.run()
    all_mtimes = get_parquet_mtimes(tmp_path)
    assert (
        january_mtimes.items() < all_mtimes.items() and not resumed_backfill.pending()
    )

    resumed_backfill.write([january_partition])
    assert (
        all_mtimes.items() - get_parquet_mtimes(tmp_path).items()
        == january_mtimes.items()
    )
    expected_panel = run_sql(
        awkward.folder, f"FROM ({shared_sql.PANEL}) WHERE date IS NOT NULL"
    )
    assert_same_table(resumed_backfill.read(), expected_panel)


def test_every_distinct_report_is_either_accepted_or_quarantined(awkward, tmp_path):
    output_tables = intake.ingest_reports(
        awkward.sales_feed(), awkward.calendar(), str(tmp_path)
    )
    assert_same_table(
        output_tables.accepted, run_sql(awkward.folder, shared_sql.VALID_REPORTS)
    )
    report_ids = sorted(
        report_id
        for df in output_tables
        for report_id in collect_sorted_rows(df, "report_id")
    )
    assert report_ids == sorted(
        set(collect_sorted_rows(awkward.sales_feed(), "report_id"))
    )


def test_load_exports_separates_valid_and_rejected_lines(awkward, tmp_path):
    lines_df = awkward.export_lines().filter(
        F.col("file_name").isin("plain.csv", "shuffled.csv")
    )
    loaded_df, rejected_df = intake.load_exports(lines_df, str(tmp_path))
    assert collect_sorted_rows(
        loaded_df.filter("line_no IN (5, 6)"), "dept_id", "store_id", "d", "sales"
    ) == [
        ("p", "s", "d_1", 999_999_999),
        ("p", "s", "d_2", None),
        ('p, "q"', " s ", "d_1", None),
        ('p, "q"', " s ", "d_2", 7),
    ]
    reordered_columns_df = loaded_df.filter("file_name = 'shuffled.csv'")
    assert collect_sorted_rows(
        reordered_columns_df, "id", "state_id", "d", "sales"
    ) == [
        ("k", "t", "d,9", 4),
        ("k", "t", "d_3", 5),
    ]
    reasons = [
        reason for _, reason in collect_sorted_rows(rejected_df, "line_no", "reason")
    ]
    assert reasons == ["field_count"] * 2 + ["missing_id"] + ["bad_number"] * 7 + [
        "field_count"
    ]


def test_backfill_uses_concurrent_writers_instead_of_sorting(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def capture_limit_and_write(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_limit_and_write)
    backfill = PanelBackfill(make_raw_inputs(spark, {"A": [1] * 40}), str(tmp_path))
    backfill.run()
    assert min(writer_limits) > 12 and spark.conf.get(conf_key) == "0"
    assert collect_sorted_rows(backfill.account(), "row_count") == [(12,), (28,)]
