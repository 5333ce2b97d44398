"""Model features: calendar fields, sales lags and trailing statistics per series.

Lags count rows, not days, so features must be derived on a dense panel before any row is dropped.
For a stored panel, they are computed with one window per series. For raw inputs, the same values
are computed directly from the packed histories, without sorting or shuffling daily rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import (
    EVENT_COLUMNS,
    MODEL_FEATURES,
    SERIES_KEY,
    SERIES_DAY_KEY,
    TARGET,
)
from shelfcast.functions.arrays import quoted
from shelfcast.functions.dates import calendar_features
from shelfcast.functions.numbers import finite_or_null
from shelfcast.functions.trailing import (
    MODEL_TRAILING_FEATURES,
    DEFAULT_TRAILING_FEATURES,
    TrailingFeatures,
)
from shelfcast.operators.history import UNITS, SeriesHistory, build_priced_history
from shelfcast.operators.panel import explode_history
from shelfcast.operators.wide import DAY_INDEX, filter_inputs_by_state
from shelfcast.sources.tables import RawInputs


def add_calendar_features(panel: DataFrame, date_col: str = "date") -> DataFrame:
    """Parse ``date_col`` and add or overwrite the month, week, weekday and is_weekend columns."""
    return panel.withColumn(date_col, F.to_date(date_col)).withColumns(
        calendar_features(date_col)
    )


def _derive_features(
    df: DataFrame,
    features: TrailingFeatures,
    lag_fn: Callable[[int], Column],
    complete_only: bool = False,
) -> DataFrame:
    """Add the features, computing each lag once even if several features use it.

    The completeness filter checks the lags, not the features. Otherwise Spark would inline every
    feature expression into it, and the generated method would be too large for the JVM to compile.
    """
    lag_cols = {f"_back_{offset}": lag_fn(offset) for offset in features.offsets}
    df = df.withColumns(lag_cols)
    if complete_only:
        df = df.dropna(subset=list(lag_cols))
    feature_cols = features.derive(lambda offset: F.col(f"_back_{offset}"))
    return df.withColumns(feature_cols).drop(*lag_cols)


def add_trailing_features(
    panel: DataFrame,
    features: TrailingFeatures = DEFAULT_TRAILING_FEATURES,
    keys: Sequence[str] = SERIES_KEY,
    date_col: str = "date",
    target_col: str = TARGET,
) -> DataFrame:
    """Add lags and rolling statistics of ``target_col`` within each series.

    Rows with a null date sort first and their target is ignored, so they get null features and
    don't affect other rows.
    """
    series_window = Window.partitionBy(*keys).orderBy(date_col)
    value = F.when(
        F.isnotnull(date_col), finite_or_null(F.col(target_col).cast("double"))
    )
    with_value = panel.withColumn("_value", value)
    return _derive_features(
        with_value, features, lambda k: F.lag("_value", k).over(series_window)
    ).drop("_value")


def add_features(
    panel: DataFrame, features: TrailingFeatures = DEFAULT_TRAILING_FEATURES
) -> DataFrame:
    """Add calendar and trailing features to a panel, preserving all rows and columns."""
    return add_trailing_features(add_calendar_features(panel), features)


def cells_with_features(
    history: SeriesHistory,
    features: TrailingFeatures = DEFAULT_TRAILING_FEATURES,
    complete_only: bool = False,
) -> DataFrame:
    """Add lags and rolling statistics to ``history.cells()``; optionally drop rows missing any."""
    day_index = F.col(DAY_INDEX)
    if history.dated_days < len(history.days):
        day_index = F.when(day_index < history.dated_days, day_index)
    daily_df = history.cells().withColumn("_dated_day", history.index_of(day_index))

    def get_lagged_sales(offset: int) -> Column:
        return F.get(UNITS, F.col("_dated_day") - offset).cast("double")

    return _derive_features(daily_df, features, get_lagged_sales, complete_only)


def build_features(
    inputs: RawInputs,
    state: str | None = None,
    features: TrailingFeatures = DEFAULT_TRAILING_FEATURES,
) -> DataFrame:
    """Build the same rows as ``add_features(build_panel(inputs, state))`` without a window."""
    history = build_priced_history(filter_inputs_by_state(inputs, state))
    daily_df = cells_with_features(history, features)
    features_df = add_calendar_features(
        explode_history(history, inputs.calendar, daily_df, features.names)
    )
    return features_df.select(
        *map(quoted, features_df.drop(*features.names).columns), *features.names
    )


def scorable_days(history: SeriesHistory) -> DataFrame:
    """The :func:`scorable_rows` of packed histories, without building the feature table."""
    daily_df = cells_with_features(history, MODEL_TRAILING_FEATURES, complete_only=True)
    priced_df = daily_df.filter(F.isnotnull("sell_price"))
    return select_model_columns(priced_df.withColumns(calendar_features("date")))


def labelled_days(history: SeriesHistory) -> DataFrame:
    """The :func:`labelled_rows` of packed histories, without building the feature table."""
    return scorable_days(history).filter(F.isnotnull(TARGET))


def select_model_columns(features_df: DataFrame) -> DataFrame:
    """Select the key columns, the target and the model features."""
    return features_df.select(*SERIES_DAY_KEY, TARGET, *MODEL_FEATURES)


def filter_scorable_rows(features_df: DataFrame) -> DataFrame:
    """Return rows where all model features are non-null. Sales may be null."""
    return select_model_columns(features_df).dropna(subset=list(MODEL_FEATURES))


def filter_labelled_rows(features_df: DataFrame) -> DataFrame:
    """Return scorable rows with non-null sales, for model training and evaluation."""
    return filter_scorable_rows(features_df).filter(F.col(TARGET).isNotNull())


def fully_complete_rows(features_df: DataFrame) -> DataFrame:
    """Return rows with no nulls in any column.

    Event columns are null on non-event days, so this keeps only days with two events. Prefer
    :func:`filter_labelled_rows` unless that is the intent.
    """
    # Separate predicates on the event columns can be pushed down to the calendar.
    for name in set(EVENT_COLUMNS).intersection(features_df.columns):
        features_df = features_df.filter(F.isnotnull(name))
    return select_model_columns(features_df.dropna(how="any"))
