"""Series histories packed into one row each, with arrays of daily units and weekly prices.

Sales and prices are joined in this form, before being exploded into daily rows. Each series' IDs
are then shuffled once instead of once per day, and subsequent lookups (this week's price, last
week's sales) are array accesses rather than joins or sorted windows. Row size is bounded by the
number of day columns, so there are no hot keys.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import ID_COLUMNS, SERIES_KEY, SERIES_WEEK_KEY
from shelfcast.functions.arrays import (
    column_array,
    prevent_inlining,
    literal_array,
    quoted,
)
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.wide import (
    DAY_INDEX,
    Day,
    get_ordered_days,
    day_columns,
    explode_days,
)
from shelfcast.sources import schemas
from shelfcast.sources.tables import RawInputs
from shelfcast.sources.workspace import checkpointed

UNITS = "_units"
_PRICES = "_prices"
_PIECE = "_piece"

# Packed rows are small, so sizing partitions by bytes would give too few tasks after the explode.
# This many panel rows, at over 300 bytes each, can still be sorted in a task's memory.
CELLS_PER_TASK = 1_000_000


class DayRange(NamedTuple):
    """A range of day indices ``[start, stop)`` and the number of tasks allocated to it."""

    start: int
    stop: int
    tasks: int


def _distinct_weeks(days: Iterable[Day]) -> list[int]:
    return sorted({day.week for day in days if day.week is not None})


@dataclass(frozen=True)
class SeriesHistory:
    """One row per series, with arrays aligned to ``days``, hash-partitioned into ``partitions``."""

    frame: DataFrame
    days: Sequence[Day]
    series_count: int
    partitions: int
    price_columns: Sequence[str] = ()

    @property
    def dated_days(self) -> int:
        """The number of days with a non-null date. These come first, in date order."""
        return sum(day.date is not None for day in self.days)

    def checkpointed(self) -> "SeriesHistory":
        """The same history from shared storage, for jobs that read it more than once."""
        return replace(self, frame=checkpointed(self.frame))

    def date_on(self, day: Column) -> Column:
        """Return the date at an index into ``days``, or null if out of range."""
        return F.get(literal_array([entry.date for entry in self.days], "date"), day)

    def index_of(self, day: Column) -> Column:
        """Convert an index into ``days`` to an index into the row's ``UNITS`` array."""
        return day

    def sales_on(self, day: Column) -> Column:
        """Return the series' sales at an index into ``days``, or null if out of range."""
        return F.get(UNITS, self.index_of(day))

    def price_on(self, day: Column, column: str = "sell_price") -> Column:
        """Return the series' price ``column`` for the week containing the given day index."""
        return F.get(_PRICES, self._price_slot(day))[column]

    def cells(self) -> DataFrame:
        """Explode to one row per series and day: IDs, ``DAY_INDEX``, d, sales, date, week, prices.

        The arrays remain available to the ``*_on`` expressions. This adds no overhead as long as
        the next step selects the columns it needs before any shuffle.
        """
        day = F.col(DAY_INDEX)
        return self._spread().withColumns(
            {
                "d": F.get(
                    literal_array([entry.label for entry in self.days], "string"), day
                ),
                "date": self.date_on(day),
                "wm_yr_wk": F.get(
                    literal_array([entry.week for entry in self.days], "long"), day
                ),
                **{name: self.price_on(day, name) for name in self.price_columns},
            }
        )

    def in_pieces(
        self, day_ranges: Sequence[DayRange], lookback: int = 0
    ) -> "SeriesHistory":
        """Split into one row per series and day range, with separate partitions for each range.

        The resulting ``cells()`` are grouped by date without shuffling daily rows. Each chunk also
        includes the preceding ``lookback`` days of sales for lag lookups.
        """
        if not day_ranges:
            return self
        weeks = _distinct_weeks(self.days)
        chunks = []
        num_partitions = 0
        for day_range in day_ranges:
            week_indices = [
                weeks.index(week)
                for week in _distinct_weeks(self.days[day_range.start : day_range.stop])
            ]
            bounds = {
                "first_day": max(day_range.start - lookback, 0),
                "first_slot": min(week_indices, default=0),
                "stop_slot": max(week_indices, default=0) + 1,
            }
            chunks.append(
                {**day_range._asdict(), **bounds, "first_task": num_partitions}
            )
            num_partitions += day_range.tasks
        chunk = F.col(_PIECE)
        fields = ", ".join(f"{name}: int" for name in chunks[0])

        def slice_array(array_col: str, start_field: str, stop_field: str) -> Column:
            return F.slice(
                array_col,
                chunk[start_field] + 1,
                chunk[stop_field] - chunk[start_field],
            )

        sliced_arrays = {UNITS: slice_array(UNITS, "first_day", "stop")}
        if self.price_columns:
            sliced_arrays[_PRICES] = slice_array(_PRICES, "first_slot", "stop_slot")
        partition_id = chunk["first_task"] + F.pmod(F.hash(*SERIES_KEY), chunk["tasks"])
        chunked_df = (
            self.frame.withColumn(
                _PIECE, F.explode(literal_array(chunks, f"struct<{fields}>"))
            )
            .withColumns(sliced_arrays)
            .repartitionById(num_partitions, partition_id)
            .sortWithinPartitions(*SERIES_KEY)
        )
        return _ChunkedHistory(
            chunked_df, self.days, self.series_count, num_partitions, self.price_columns
        )

    def _price_slot(self, day: Column) -> Column:
        index_by_week = {
            week: index for index, week in enumerate(_distinct_weeks(self.days))
        }
        return F.get(
            literal_array(
                [index_by_week.get(entry.week) for entry in self.days], "int"
            ),
            day,
        )

    def _spread(self) -> DataFrame:
        return self.frame.select("*", explode_days(F.col(UNITS), len(self.days)))


class _ChunkedHistory(SeriesHistory):
    """A history whose rows contain only the days and weeks within their ``_PIECE`` bounds."""

    def index_of(self, day: Column) -> Column:
        return day - F.col(_PIECE)["first_day"]

    def _price_slot(self, day: Column) -> Column:
        return super()._price_slot(day) - F.col(_PIECE)["first_slot"]

    def _spread(self) -> DataFrame:
        exploded = (
            super()
            ._spread()
            .withColumn(DAY_INDEX, F.col(DAY_INDEX) + F.col(_PIECE)["first_day"])
        )
        return exploded.filter(F.col(DAY_INDEX) >= F.col(_PIECE)["start"])


def tasks_for(spark: SparkSession, cells: int) -> int:
    """Return the number of partitions needed to explode series into ``cells`` daily rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(cells / CELLS_PER_TASK))


def build_sales_history(
    sales: DataFrame, calendar: DataFrame, days: Sequence[Day] | None = None
) -> SeriesHistory:
    """Pack the day columns into a date-ordered array and repartition by series.

    ``days`` defaults to all day columns. If a subset is given, only those columns are read. Days
    with no matching column have null sales.
    """
    days = get_ordered_days(sales, calendar) if days is None else days
    existing_labels = set(day_columns(sales))
    units = column_array(
        [day.label if day.label in existing_labels else None for day in days], "int"
    )
    series_count = sales.count()
    num_partitions = tasks_for(sales.sparkSession, series_count * len(days))
    packed_df = sales.select(*ID_COLUMNS, units.alias(UNITS)).repartition(
        num_partitions, *SERIES_KEY
    )
    return SeriesHistory(packed_df, days, series_count, num_partitions)


def price_conflict_error() -> Column:
    """Return an expression that fails the job, naming the series with conflicting weekly prices."""
    message = "The prices have different rows for one week of %s, %s."
    return F.raise_error(F.format_string(message, *SERIES_KEY))


def build_priced_history(
    inputs: RawInputs, days: Sequence[Day] | None = None
) -> SeriesHistory:
    """Join each series' weekly prices to the result of :func:`build_sales_history`.

    Identical price rows are deduplicated, NaN and infinite prices become null, and conflicting
    rows for the same series and week fail the job.
    """
    sales, calendar, prices = inputs
    history = build_sales_history(sales, calendar, days)

    schemas.require_columns(prices, schemas.PRICES, "the price table")
    price_columns = [name for name in prices.columns if name not in SERIES_WEEK_KEY]
    weeks = _distinct_weeks(history.days)
    week = F.col("wm_yr_wk").cast("long")
    # The week filter and collect_set bound each group's size by the number of weeks, even map-side.
    entries = F.collect_set(
        F.struct(week.alias("week"), F.struct(*map(quoted, price_columns)))
    )
    has_unique_weeks = F.size(F.array_distinct(entries["week"])) == F.size(entries)
    prices_by_week = F.when(has_unique_weeks, F.map_from_entries(entries)).otherwise(
        price_conflict_error()
    )
    series_prices = (
        prices.filter(week.isin(weeks))
        .withColumn("sell_price", finite_or_null(F.col("sell_price").cast("double")))
        .groupBy(*SERIES_KEY)
        .agg(prices_by_week.alias(_PRICES))
        .repartition(history.partitions, *SERIES_KEY)
    )
    # Force a sort-merge join: prices compress so well that Spark could attempt a huge broadcast.
    joined = history.frame.join(series_prices.hint("merge"), list(SERIES_KEY), "left")
    ordered_prices = F.transform(
        literal_array(weeks, "long"), lambda key: F.try_element_at(_PRICES, key)
    )
    priced_df = joined.withColumn(_PRICES, prevent_inlining(ordered_prices))
    # The join uses at least spark.sql.shuffle.partitions partitions. Restore the partition count
    # on the packed rows, or callers that rely on ``partitions`` would have to shuffle daily rows.
    if history.partitions < int(
        sales.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        priced_df = priced_df.repartition(history.partitions, *SERIES_KEY)
    return replace(history, frame=priced_df, price_columns=price_columns)
