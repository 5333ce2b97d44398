"""Data quality checks for raw input consistency and stored panel completeness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import EVENT_COLUMNS, ID_COLUMNS, SERIES_KEY, SERIES_WEEK_KEY
from shelfcast.functions.arrays import quoted
from shelfcast.functions.numbers import total
from shelfcast.operators.profiling import count_unexpected_duplicates
from shelfcast.operators.stacking import aggregate_to_rows
from shelfcast.operators.wide import (
    filter_calendar_by_labels,
    get_ordered_days,
    filter_inputs_by_state,
)
from shelfcast.sources import schemas
from shelfcast.sources.literal import create_local_dataframe
from shelfcast.sources.tables import RawInputs

_NULLABLE_COLUMNS = ("sell_price", *EVENT_COLUMNS)


def source_compatibility(inputs: RawInputs, state: str | None) -> DataFrame:
    """Report row and column counts for the inputs and each stage of building a state's panel.

    ``unmatched_rows`` counts rows with no match in the calendar or price join. Unlike the panel,
    the last stage doesn't deduplicate prices, so join fan-out shows up as extra rows.
    Counts are derived from aggregates per series and week, without materialising daily rows.
    """
    sales, calendar, prices = inputs
    state_inputs = filter_inputs_by_state(inputs, state)
    labels = [day.label for day in get_ordered_days(sales, calendar)]
    matched_days = filter_calendar_by_labels(calendar, labels)

    days_per_week = matched_days.groupBy("wm_yr_wk").agg(F.count("*").alias("days"))
    priced_count, price_match_count = (
        state_inputs.prices.groupBy(*SERIES_WEEK_KEY)
        .agg(F.count("*").alias("copies"))
        # Safe to broadcast: there are no more weeks than day columns.
        .join(F.broadcast(days_per_week), "wm_yr_wk")
        .join(state_inputs.sales.select(*SERIES_KEY), list(SERIES_KEY))
        .agg(total("days"), total(F.col("days") * F.col("copies")))
        .first()
    )

    series_count = state_inputs.sales.count()
    melted_count = series_count * len(labels)
    undated_count = series_count * (len(labels) - matched_days.count())
    unpriced_count = melted_count - priced_count
    melted_width = len((*ID_COLUMNS, "d", "sales"))
    dated_width = melted_width + len(calendar.drop("d").columns)
    priced_width = dated_width + len(prices.drop(*SERIES_WEEK_KEY).columns)
    stages = [
        ("sales", sales.count(), len(sales.columns), None),
        ("calendar", calendar.count(), len(calendar.columns), None),
        ("prices", prices.count(), len(prices.columns), None),
        ("state_sales", series_count, len(sales.columns), None),
        ("state_prices", state_inputs.prices.count(), len(prices.columns), None),
        ("melted", melted_count, melted_width, None),
        ("with_calendar", melted_count, dated_width, undated_count),
        (
            "with_prices",
            unpriced_count + price_match_count,
            priced_width,
            unpriced_count,
        ),
    ]
    ddl = "stage string, row_count bigint, column_count int, unmatched_rows bigint"
    return create_local_dataframe(sales.sparkSession, stages, ddl)


def _metric(
    name: str,
    count: Column | int | None = None,
    date: Column | None = None,
    passed=True,
) -> Column:
    return F.struct(
        F.lit(name).alias("metric"),
        F.lit(count).cast("long").alias("count_value"),
        F.lit(date).cast("date").alias("date_value"),
        F.lit(passed).alias("passed"),
    )


def validate_panel(panel: DataFrame) -> DataFrame:
    """Return one row per data quality metric, with its value and whether the check ``passed``.

    Raises on a schema mismatch. Unequal series lengths, duplicate rows and nulls outside the price
    and event columns are reported as failed checks instead, so that one run shows them all.
    """
    expected_schema = {**schemas.PANEL, **schemas.payout_flag_schema(panel.columns)}
    names = schemas.require_schema(panel, expected_schema, "the panel").columns
    duplicate_count = count_unexpected_duplicates(panel, key=(*SERIES_KEY, "d"))

    series_stats = panel.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("length"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *[
            F.count(quoted(name)).alias(f"filled_{index}")
            for index, name in enumerate(names)
        ],
    )
    min_length, max_length = (
        F.coalesce(agg_fn("length"), F.lit(0)) for agg_fn in (F.min, F.max)
    )
    metrics = [
        _metric("rows", total("length")),
        _metric("columns", len(names)),
        _metric("series", F.count("*")),
        _metric("min_series_rows", min_length),
        _metric("max_series_rows", max_length, passed=max_length == min_length),
        _metric("duplicate_rows", duplicate_count, passed=duplicate_count == 0),
        _metric("first_date", date=F.min("first_date")),
        _metric("last_date", date=F.max("last_date")),
    ]
    for index, name in enumerate(names):
        null_count = total("length") - total(f"filled_{index}")
        passed = True if name in _NULLABLE_COLUMNS else null_count == 0
        metrics.append(_metric(f"nulls:{name}", null_count, passed=passed))
    return aggregate_to_rows(series_stats, metrics)
