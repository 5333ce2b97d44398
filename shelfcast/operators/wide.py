"""Operations on the wide sales table, which has one row per series and one column per day."""

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import ID_COLUMNS
from shelfcast.functions.arrays import column_array, array_index_of, literal_array
from shelfcast.sources import schemas
from shelfcast.sources.tables import RawInputs

# Zero-based index of a day column among those being reshaped.
DAY_INDEX = "_day"


class Day(NamedTuple):
    """A day label with its date and retail week, both ``None`` if it isn't in the calendar."""

    label: str
    date: datetime.date | None
    week: int | None


def day_columns(sales: DataFrame) -> list[str]:
    """Return the day column names: all columns except the six ID columns."""
    schemas.require_columns(sales, ID_COLUMNS, "the wide sales table")
    return [name for name in sales.columns if name not in ID_COLUMNS]


def filter_sales_by_state(sales: DataFrame, state: str | None) -> DataFrame:
    """Return rows whose ``state_id`` equals ``state``, or all rows if ``state`` is empty."""
    return sales.filter(F.col("state_id") == state) if state else sales


def filter_prices_by_state(prices: DataFrame, state: str | None) -> DataFrame:
    """Return rows whose ``store_id`` starts with ``state``, or all rows if ``state`` is empty.

    Prices have no state column, so predicate pushdown relies on this naming convention.
    """
    return prices.filter(F.col("store_id").startswith(state)) if state else prices


def filter_inputs_by_state(inputs: RawInputs, state: str | None) -> RawInputs:
    """Filter the raw inputs to one state, or return them unchanged if ``state`` is empty."""
    return inputs._replace(
        sales=filter_sales_by_state(inputs.sales, state),
        prices=filter_prices_by_state(inputs.prices, state),
    )


def filter_calendar_by_labels(calendar: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Filter the calendar to the given day labels, adding each label's index as ``DAY_INDEX``."""
    schemas.require_columns(calendar, schemas.CALENDAR_KEYS, "the calendar")
    day_index = array_index_of(literal_array(labels, "string"), F.col("d"))
    return calendar.withColumns(
        {"date": F.to_date("date"), DAY_INDEX: day_index}
    ).filter(F.col(DAY_INDEX) >= 0)


def collect_days(calendar: DataFrame, at_most: int) -> list[Day]:
    """Collect calendar days in date order. Raises on duplicates or more than ``at_most`` rows."""
    rows = calendar.select("d", F.to_date("date"), "wm_yr_wk").take(at_most + 1)
    days = [Day(*row) for row in rows]
    if len(days) > at_most or len({day.label for day in days}) < len(days):
        raise ValueError("The calendar lists a day more than once.")
    return sorted(days, key=lambda day: (day.date or datetime.date.max, day.label))


def get_ordered_days(sales: DataFrame, calendar: DataFrame) -> list[Day]:
    """Return a ``Day`` per day column in date order, with those lacking a calendar date last."""
    labels = day_columns(sales)
    days = collect_days(
        filter_calendar_by_labels(calendar, labels), at_most=len(labels)
    )
    unmatched_labels = set(labels) - {day.label for day in days}
    return days + [Day(label, None, None) for label in sorted(unmatched_labels)]


def explode_days(units: Column, day_count: int) -> Column:
    """Explode an array of daily units into one ``(DAY_INDEX, sales)`` row per element."""
    # For a non-outer explode, Spark infers a size filter that evaluates the array a second time.
    explode = F.posexplode_outer if day_count else F.posexplode
    return explode(units).alias(DAY_INDEX, "sales")


def explode_sales(sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per series and day, with the ``keep`` columns, ``DAY_INDEX`` and ``sales``.

    Exploding one array is several times faster than ``unpivot``, whose query plan has a separate
    projection for every day.
    """
    labels = day_columns(sales)
    packed = sales.select(*keep, column_array(labels, "int").alias("units"))
    return packed.select(*keep, explode_days(F.col("units"), len(labels)))


def melt_sales(sales: DataFrame) -> DataFrame:
    """Unpivot to the six ID columns, day label ``d`` and ``sales``, preserving zeros and nulls."""
    label = F.get(literal_array(day_columns(sales), "string"), F.col(DAY_INDEX))
    return explode_sales(sales, ID_COLUMNS).select(
        *ID_COLUMNS, label.alias("d"), "sales"
    )


def series_totals(sales: DataFrame) -> DataFrame:
    """Return the six ID columns and ``total_sales`` for each series, without unpivoting."""
    units = column_array(day_columns(sales), "int")
    initial = F.lit(0).cast("long")
    total_sales = F.aggregate(
        units, initial, lambda acc, value: acc + F.coalesce(value, F.lit(0))
    )
    return sales.select(*ID_COLUMNS, total_sales.alias("total_sales"))
