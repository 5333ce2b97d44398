"""Queries that replay the stored logs through the streaming jobs.

Each log is split into batches in arrival order, and the stream resumes from its checkpoint for
every batch. The result is the job's output table after the last batch.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.quantiles import arrival_batches
from shelfcast.queries._shared import NUM_BATCHES
from shelfcast.sources.tables import RetailTables
from shelfcast.sources.workspace import new_scratch_path
from shelfcast.streaming.forecasts import CurrentRecommendations, ForecastErrorMonitor
from shelfcast.streaming.reports import (
    NextDayFeatures,
    ReportIngestJob,
    StoreDailySales,
)
from shelfcast.streaming.requests import LookupTrafficMonitor


def _new_stream_paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    job_dir = new_scratch_path(spark, purpose)
    return f"{job_dir}/inbox", job_dir


def _report_batches(tables: RetailTables) -> list[DataFrame]:
    return arrival_batches(tables.sales_feed(), "report_id", NUM_BATCHES)


def _forecast_batches(tables: RetailTables) -> list[DataFrame]:
    return arrival_batches(tables.forecasts(), "forecast_id", NUM_BATCHES)


def stream_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid store reports, deduplicated and enriched with calendar fields and prices."""
    tables = RetailTables(spark, data_dir)
    job = ReportIngestJob(
        *_new_stream_paths(spark, "landing"), tables.calendar(), tables.prices()
    )
    return job.replay(_report_batches(tables))


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sales totals per store, applying late reports and corrections."""
    tables = RetailTables(spark, data_dir)
    job = StoreDailySales(*_new_stream_paths(spark, "daily-sales"), tables.calendar())
    return job.replay(_report_batches(tables))


def stream_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each series' next-day lag and rolling features as reports arrive."""
    tables = RetailTables(spark, data_dir)
    job = NextDayFeatures(
        *_new_stream_paths(spark, "next-day-features"), tables.calendar()
    )
    return job.replay(_report_batches(tables))


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each series' newsvendor stock level as forecasts arrive."""
    job = CurrentRecommendations(spark, *_new_stream_paths(spark, "current-stock"))
    return job.replay(_forecast_batches(RetailTables(spark, data_dir)))


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's daily error as forecasts and reruns arrive."""
    job = ForecastErrorMonitor(spark, *_new_stream_paths(spark, "forecast-error"))
    return job.replay(_forecast_batches(RetailTables(spark, data_dir)))


def stream_lookup_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of recommendation requests, misses and distinct matched series."""
    tables = RetailTables(spark, data_dir)
    job = LookupTrafficMonitor(
        *_new_stream_paths(spark, "lookup-traffic"), tables.forecasts()
    )
    return job.replay(
        arrival_batches(tables.stock_requests(), "request_id", NUM_BATCHES)
    )
