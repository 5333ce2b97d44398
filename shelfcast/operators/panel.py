"""The daily panel: one row per store, item and day, with calendar fields and the week's price."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import ID_COLUMNS, SERIES_KEY, SERIES_WEEK_KEY
from shelfcast.functions.arrays import quoted
from shelfcast.functions.numbers import finite_or_null, has_multiple_values
from shelfcast.operators.history import (
    SeriesHistory,
    DayRange,
    price_conflict_error,
    build_priced_history,
)
from shelfcast.operators.narrowing import Narrowing, apply_types, choose_types
from shelfcast.operators.ranking import add_row_number_single_partition
from shelfcast.operators.wide import (
    DAY_INDEX,
    filter_calendar_by_labels,
    day_columns,
    filter_inputs_by_state,
)
from shelfcast.sources.literal import create_local_dataframe
from shelfcast.sources.tables import RawInputs


def build_panel(inputs: RawInputs, state: str | None = None) -> DataFrame:
    """Build the panel for one state, or for all states if ``state`` is empty.

    Each cell of the wide table produces exactly one row. Days missing from the calendar have null
    calendar columns, and weeks without a price have null price columns. Extra calendar and price
    columns pass through.
    """
    return explode_history(
        build_priced_history(filter_inputs_by_state(inputs, state)), inputs.calendar
    )


def explode_history(
    history: SeriesHistory,
    calendar: DataFrame,
    daily_df: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode packed histories into panel rows.

    To include derived columns, add them to ``history.cells()``, pass the result as ``daily_df``
    and list them in ``keep``.
    """
    leading_cols = [*ID_COLUMNS, "d", "sales"]
    calendar_cols = [quoted(name) for name in calendar.columns if name != "d"]
    trailing_cols = [*map(quoted, history.price_columns), *keep]

    daily_df = (history.cells() if daily_df is None else daily_df).select(
        DAY_INDEX, *leading_cols, *trailing_cols
    )
    # Safe to broadcast: building the history validated that there is at most one row per day column.
    days = F.broadcast(
        filter_calendar_by_labels(calendar, [day.label for day in history.days]).drop(
            "d"
        )
    )
    return daily_df.join(days, DAY_INDEX, "left").select(
        *leading_cols, *calendar_cols, *trailing_cols
    )


def build_downcast_panel(
    history: SeriesHistory, calendar: DataFrame, day_ranges: Sequence[DayRange] = ()
) -> tuple[DataFrame, list[Narrowing]]:
    """Return the panel downcast to the narrowest numeric types, along with the chosen types.

    Sales and prices are joined once. The min/max scan reads only the checkpointed histories.
    Given ``day_ranges`` covering all days, the panel is partitioned by range instead of by series.
    """
    history = history.checkpointed()
    downcasts = choose_types(explode_history(history, calendar))
    return (
        apply_types(
            explode_history(history.in_pieces(day_ranges), calendar), downcasts
        ),
        downcasts,
    )


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Return one row per series and week, replacing NaN and infinite prices with null.

    As in the panel, conflicting rows for the same series and week fail the job.
    """
    value_cols = {
        name: F.col(quoted(name)) for name in prices.drop(*SERIES_WEEK_KEY).columns
    }
    value_cols["sell_price"] = finite_or_null("sell_price")
    conflict_check = F.when(
        has_multiple_values(F.xxhash64(*value_cols.values())), price_conflict_error()
    )
    agg_exprs = [
        conflict_check.otherwise(F.first(value)).alias(name)
        for name, value in value_cols.items()
    ]
    return (
        prices.groupBy(*SERIES_WEEK_KEY)
        .agg(*agg_exprs)
        .select(*map(quoted, prices.columns))
    )


def add_weekly_prices(
    daily_df: DataFrame, prices: DataFrame, weeks: Sequence[int]
) -> DataFrame:
    """Add the price columns to daily rows. Every row's ``wm_yr_wk`` must be in ``weeks``.

    Prices are joined as one row per series, so input partitioned by series is not reshuffled.
    """
    week = F.col("wm_yr_wk")
    price_struct = F.struct(*map(quoted, prices.drop(*SERIES_WEEK_KEY).columns))
    prices_by_week = F.map_from_entries(
        F.collect_list(F.struct(week.cast("long"), price_struct))
    )
    weekly_prices = deduplicate_prices(prices.filter(week.isin(list(weeks))))
    # Force a sort-merge join: prices compress so well that Spark could attempt a huge broadcast.
    series_prices = (
        weekly_prices.groupBy(*SERIES_KEY)
        .agg(prices_by_week.alias("_price"))
        .hint("merge")
    )
    return (
        daily_df.join(series_prices, list(SERIES_KEY), "left")
        .withColumn("_price", F.try_element_at("_price", week.cast("long")))
        .select(
            *SERIES_WEEK_KEY,
            *map(quoted, daily_df.drop(*SERIES_WEEK_KEY).columns),
            "_price.*"
        )
    )


def preview_panel(inputs: RawInputs, count: int = 5) -> DataFrame:
    """Return the panel's first rows by store, item, date and day label, numbered as ``place``.

    These rows can only belong to the first ``count`` series, so a scan of the key columns finds
    those series and only their rows are read in full.
    """
    sales, calendar, prices = inputs
    first_series = sales.select(*SERIES_KEY).orderBy(*SERIES_KEY).take(count)
    store_filter, item_filter = (
        F.col(key).isin([series[key] for series in first_series]) for key in SERIES_KEY
    )
    filtered_inputs = RawInputs(
        sales.filter(store_filter & item_filter),
        calendar,
        prices.filter(store_filter & item_filter),
    )
    daily_df = (
        build_priced_history(filtered_inputs)
        .cells()
        .select(*SERIES_KEY, "d", "date", "sales", "sell_price")
    )
    sort_cols = [*SERIES_KEY, F.asc_nulls_last("date"), "d"]
    return add_row_number_single_partition(
        daily_df.orderBy(*sort_cols).limit(count), *sort_cols
    ).select("place", *daily_df.columns)


def panel_column_sources(inputs: RawInputs) -> list[DataFrame]:
    """Return DataFrames whose columns have the same distinct values as those of the panel.

    The IDs vary only by series and the calendar columns only by day, so distinct-value profiling
    can read one row per series and one per day instead of their Cartesian product.
    """
    sales, calendar, prices = inputs
    labels = [] if sales.select("id").isEmpty() else day_columns(sales)
    days = create_local_dataframe(sales.sparkSession, zip(labels), "d string")
    price_columns = map(quoted, prices.drop(*SERIES_WEEK_KEY).columns)
    return [
        sales.select(*ID_COLUMNS).filter(F.lit(bool(labels))),
        days.join(calendar, "d", "left"),
        build_priced_history(inputs).cells().select(*price_columns),
    ]
