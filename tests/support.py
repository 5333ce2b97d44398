"""Helpers for building small tables and comparing results."""

import datetime
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shelfcast.sources import schemas
from shelfcast.sources.literal import create_local_dataframe
from shelfcast.sources.tables import RawInputs

FIRST_DATE = datetime.date(2020, 1, 4)


def day(number: int) -> datetime.date:
    """Return the date for the label ``d_<number>`` in the test calendars. Day 1 is a Saturday."""
    return FIRST_DATE + datetime.timedelta(days=number - 1)


def make_timestamp(hours: float) -> datetime.datetime:
    """Return the UTC timestamp ``hours`` hours after the start of day 1."""
    start = datetime.datetime.combine(FIRST_DATE, datetime.time(), datetime.UTC)
    return start + datetime.timedelta(hours=hours)


def frame(spark, schema, rows) -> DataFrame:
    """Create a small DataFrame from tuples, using a DDL string or a column-to-type mapping."""
    return create_local_dataframe(
        spark, rows, schema if isinstance(schema, str) else schemas.to_ddl(schema)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column order, types and rows match, ignoring row order.

    Floating-point values are compared with a tolerance; all other values must match exactly.
    """
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatch = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: {mismatch[0]} instead of {mismatch[1]}"
            )


def _normalize_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    return pa.table(columns, names=table.column_names).sort_by(sort_keys)


def make_raw_inputs(
    spark, sales_by_item: dict[str, list], prices=None, calendar_days: int = 0
) -> RawInputs:
    """Build raw inputs for store CA_1 from daily sales per item and ``(item, week, price)`` rows.

    Weeks are numbered from 1. If ``prices`` is omitted, every item costs 2 in every week.
    """
    num_days = len(next(iter(sales_by_item.values())))
    day_numbers = range(1, max(num_days, calendar_days) + 1)
    calendar_rows = [
        (f"d_{number}", day(number), (number + 6) // 7) for number in day_numbers
    ]
    if prices is None:
        prices = [
            (item, week, 2.0)
            for item in sales_by_item
            for week in {week for *_, week in calendar_rows}
        ]
    sales_schema = {
        **schemas.SALES_IDS,
        **{label: "int" for label, *_ in calendar_rows[:num_days]},
    }
    sales_rows = [
        (item, item, "DEPT", "CAT", "CA_1", "CA", *units)
        for item, units in sales_by_item.items()
    ]
    return RawInputs(
        frame(spark, sales_schema, sales_rows),
        frame(spark, schemas.CALENDAR_KEYS, calendar_rows),
        frame(spark, schemas.PRICES, [("CA_1", *price) for price in prices]),
    )


def get_parquet_mtimes(data_dir) -> dict[str, int]:
    """Map each Parquet file under ``data_dir`` to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(data_dir).rglob("*.parquet")
    }


def count_parquet_rows(data_dir) -> int:
    """Count the rows in all Parquet files under ``data_dir``, including files no longer in use."""
    return sum(pq.read_metadata(path).num_rows for path in get_parquet_mtimes(data_dir))


@contextmanager
def settings(spark, values: dict) -> Iterator[None]:
    """Set Spark session configs and unset them on exit. Previous values are not restored."""
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in values:
            spark.conf.unset(name)
