"""Tests that streaming jobs match batch results regardless of arrival order and after a crash."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfcast.queries import streams_sql
from shelfcast.sources import schemas
from shelfcast.sources.files import RecordLog
from shelfcast.streaming.forecasts import CurrentRecommendations, ForecastErrorMonitor
from shelfcast.streaming.reports import (
    NextDayFeatures,
    ReportIngestJob,
    StoreDailySales,
)
from shelfcast.streaming.requests import LookupTrafficMonitor
from tests.support import (
    assert_same_table,
    day,
    frame,
    make_timestamp,
    collect_sorted_rows,
    run_sql,
    make_raw_inputs,
    count_parquet_rows,
)

JOBS = {
    "STREAM_FEED_LANDING": (
        "sales_feed",
        lambda tables, *paths: ReportIngestJob(
            *paths, tables.calendar(), tables.prices()
        ),
    ),
    "STREAM_DAILY_SALES": (
        "sales_feed",
        lambda tables, *paths: StoreDailySales(*paths, tables.calendar()),
    ),
    "STREAM_SERIES_FEATURES": (
        "sales_feed",
        lambda tables, *paths: NextDayFeatures(*paths, tables.calendar()),
    ),
    "STREAM_RECOMMENDATIONS": (
        "outside_forecasts",
        lambda tables, *paths: CurrentRecommendations(tables.spark, *paths),
    ),
    "STREAM_FORECAST_ERROR": (
        "outside_forecasts",
        lambda tables, *paths: ForecastErrorMonitor(tables.spark, *paths),
    ),
    "STREAM_LOOKUP_TRAFFIC": (
        "stock_requests",
        lambda tables, *paths: LookupTrafficMonitor(*paths, tables.forecasts()),
    ),
}


@pytest.fixture
def places(tmp_path):
    """Return the input and output directories for a streaming job."""
    return str(tmp_path / "inbox"), str(tmp_path / "job")


@pytest.mark.parametrize("name", JOBS)
def test_mid_batch_crash_causes_no_data_loss_or_duplicates(
    awkward, places, monkeypatch, name
):
    source_table, make_job = JOBS[name]
    events_df = awkward.as_stored(source_table)
    # Split by hash so the two batches are out of arrival order and share a third of the rows.
    hash_bucket = F.pmod(F.xxhash64(events_df.columns[0]), F.lit(3))
    make_job(awkward, *places).replay([events_df.filter(hash_bucket >= 1)])

    original_publish = RecordLog.publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise ConnectionError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(RecordLog, "publish", publish_and_crash)
        make_job(awkward, *places).replay([events_df.filter(hash_bucket <= 1)])

    resumed_job = make_job(awkward, *places)
    resumed_job.catch_up()
    assert_same_table(
        resumed_job.read(), run_sql(awkward.folder, getattr(streams_sql, name))
    )


def test_invalid_reports_are_quarantined_once(spark, places):
    _, calendar_df, prices_df = make_raw_inputs(spark, {"A": [1] * 7})
    rows = [
        (1, "CA_1", "A", day(1), 4),
        (2, None, "A", day(1), 4),
        (3, "CA_1", "A", day(99), None),
    ]
    batch_df = frame(
        spark, schemas.SALES_FEED, [(*row, make_timestamp(0), None) for row in rows * 2]
    )
    job = ReportIngestJob(
        *places, calendar_df.withColumn("event_name_1", F.lit("Fair")), prices_df
    )
    ingested_df = job.replay([batch_df.filter("report_id > 1"), batch_df])
    assert collect_sorted_rows(ingested_df, "report_id", "d", "sell_price") == [
        (1, "d_1", 2.0)
    ]
    assert collect_sorted_rows(job.quarantine.read(), "report_id", "reason") == [
        (2, "missing_key"),
        (3, "unknown_date"),
    ]


def test_late_arriving_earliest_report_zero_fills_missing_days(spark, places):
    def make_report(report_id, day_number, sales):
        return frame(
            spark,
            schemas.SALES_FEED,
            [(report_id, "S", "A", day(day_number), sales, make_timestamp(0), None)],
        )

    job = NextDayFeatures(
        *places, make_raw_inputs(spark, {"A": [1]}, calendar_days=60).calendar
    )
    columns = ("next_date", "lag_1", "lag_28", "rolling_mean_7")
    assert collect_sorted_rows(job.replay([make_report(1, 50, 14)]), *columns) == [
        (day(51), 14.0, None, None)
    ]
    assert collect_sorted_rows(job.replay([make_report(2, 1, 99)]), *columns) == [
        (day(51), 14.0, 0.0, 2.0)
    ]


def test_micro_batch_writes_only_affected_series(spark, tmp_path):
    def make_batch(schema, item_step: int, day_number: int):
        base_row = {"store_id": "S", "date": day(day_number), "sales": 1}
        rows = [
            {**base_row, "item_id": f"I{item}"} for item in range(0, 2000, item_step)
        ]
        return frame(
            spark, schema, [[row.get(name) for name in schema] for row in rows]
        )

    calendar_df = make_raw_inputs(spark, {"A": [1, 1]}).calendar
    jobs = {
        "stock": CurrentRecommendations(
            spark, f"{tmp_path}/forecasts", f"{tmp_path}/stock"
        ),
        "features": NextDayFeatures(
            f"{tmp_path}/reports", f"{tmp_path}/features", calendar_df
        ),
    }
    for name, job in jobs.items():
        result_df = job.replay(
            [make_batch(job.schema, 1, 1), make_batch(job.schema, 100, 2)]
        )
        assert (result_df.count(), count_parquet_rows(tmp_path / name)) == (2000, 2020)


def test_running_stream_processes_one_file_per_micro_batch(spark, awkward, places):
    awkward.forecasts().repartition(2).write.parquet(places[0])
    job = CurrentRecommendations(spark, *places)
    query = job.start(every="100 milliseconds", files_per_batch=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    job.catch_up()
    assert job.current.version == 2
    assert_same_table(
        job.read(), run_sql(awkward.folder, streams_sql.STREAM_RECOMMENDATIONS)
    )
