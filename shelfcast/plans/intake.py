"""Batch ingestion that writes valid records and quarantines invalid ones with a reason."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfcast.operators import exports, feed
from shelfcast.sources.parquet import write_table


class IngestResult(NamedTuple):
    """The output tables of an ingestion run: ``<folder>/accepted`` and ``<folder>/quarantine``."""

    accepted: DataFrame
    quarantined: DataFrame


def _write_ingest_tables(
    accepted: DataFrame, quarantined: DataFrame, folder: str
) -> IngestResult:
    return IngestResult(
        write_table(accepted, f"{folder}/accepted"),
        write_table(quarantined, f"{folder}/quarantine"),
    )


def load_exports(lines: DataFrame, folder: str) -> IngestResult:
    """Load wide sales exports in long format, quarantining invalid lines instead of failing."""
    validated = exports.validate_lines(lines)
    return _write_ingest_tables(
        exports.extract_valid_sales(validated),
        exports.extract_rejected_lines(validated),
        folder,
    )


def ingest_reports(
    reports: DataFrame, calendar: DataFrame, folder: str
) -> IngestResult:
    """Write each distinct store report to either the accepted or the quarantine table."""
    validated = feed.check_reports(reports, feed.calendar_by_date(calendar)).drop("d")
    return _write_ingest_tables(
        feed.accepted_reports(validated), feed.quarantined_reports(validated), folder
    )
