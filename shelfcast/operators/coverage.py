"""Data completeness and demand intermittency metrics for each series."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.arrays import literal_array
from shelfcast.functions.numbers import ColumnOrName, total
from shelfcast.operators.history import UNITS, SeriesHistory
from shelfcast.operators.wide import DAY_INDEX


def _longest_zero_run(units: Column) -> Column:
    def make_state(current: Column, longest: Column) -> Column:
        return F.struct(current.alias("current"), longest.alias("longest"))

    def update_state(acc: Column, sales: Column) -> Column:
        current = F.when(sales == 0, acc["current"] + 1).otherwise(0)
        return make_state(current, F.greatest(current, acc["longest"]))

    return F.aggregate(units, make_state(F.lit(0), F.lit(0)), update_state)[
        "longest"
    ].cast("long")


def compute_series_coverage(history: SeriesHistory) -> DataFrame:
    """Summarise each series' length, gaps, date range, selling period and longest zero-sales run.

    All metrics are computed from the per-series arrays, without exploding them into daily rows.
    """
    days = literal_array(range(len(history.days)), "int")
    dated_days = F.slice(days, 1, history.dated_days)
    selling_days = F.filter(dated_days, lambda day: history.sales_on(day) > 0)

    def count_matching(
        values: ColumnOrName, predicate: Callable[[Column], Column]
    ) -> Column:
        return F.size(F.filter(values, predicate)).cast("long")

    return history.frame.filter(F.size(days) > 0).select(
        *SERIES_KEY,
        F.size(days).cast("long").alias("row_count"),
        count_matching(UNITS, lambda sales: sales == 0).alias("zero_rows"),
        count_matching(UNITS, F.isnull).alias("null_sales_rows"),
        count_matching(days, lambda day: history.price_on(day).isNull()).alias(
            "unpriced_rows"
        ),
        history.date_on(F.array_min(dated_days)).alias("first_date"),
        history.date_on(F.array_max(dated_days)).alias("last_date"),
        history.date_on(F.array_min(selling_days)).alias("first_sale_date"),
        history.date_on(F.array_max(selling_days)).alias("last_sale_date"),
        _longest_zero_run(F.slice(UNITS, 1, history.dated_days)).alias(
            "longest_zero_run"
        ),
    )


def find_price_gaps(history: SeriesHistory) -> DataFrame:
    """Return one row per run of consecutive dated days on which a series has no price."""
    unpriced_df = (
        history.cells()
        .filter(F.col("sell_price").isNull() & F.col("date").isNotNull())
        .select(*SERIES_KEY, DAY_INDEX, "date", "sales")
    )
    # Gaps and islands: the day index minus the row number is constant across consecutive days.
    gap_id = F.col(DAY_INDEX) - F.row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy(DAY_INDEX)
    )
    return (
        unpriced_df.withColumn("stretch", gap_id)
        .groupBy(*SERIES_KEY, "stretch")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("day_count"),
            total("sales").alias("units_sold"),
        )
        .drop("stretch")
    )
