"""Recursive multi-step forecasting: each day's prediction feeds the next day's features."""

import datetime
from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import MODEL_FEATURES, PREDICTION, SERIES_KEY, TARGET
from shelfcast.functions.dates import calendar_features
from shelfcast.functions.trailing import MODEL_TRAILING_FEATURES
from shelfcast.models.base import (
    Forecaster,
    matrix_to_list_column,
    list_column_to_matrix,
)
from shelfcast.operators.features import scorable_days
from shelfcast.operators.history import UNITS, SeriesHistory, build_priced_history
from shelfcast.operators.wide import Day, get_ordered_days, collect_days
from shelfcast.sources.tables import RawInputs

# The features whose future values don't depend on future sales.
_KNOWN_FUTURE_FEATURES = ("sell_price", "month", "week", "weekday", "is_weekend")


def _get_future_days(
    calendar: DataFrame, last_date: datetime.date, num_days: int
) -> list[Day]:
    dates = [
        last_date + datetime.timedelta(days=offset) for offset in range(1, num_days + 1)
    ]
    calendar_days = collect_days(
        calendar.filter(F.to_date("date").between(dates[0], dates[-1])), num_days
    )
    days_by_date = {day.date: day for day in calendar_days}
    return [days_by_date.get(date, Day(date.isoformat(), date, None)) for date in dates]


def _predict_horizon(
    history: SeriesHistory, model: Forecaster, history_length: int, horizon: int
) -> Column:
    """Predict each series' sales for ``horizon`` days after its first ``history_length`` days."""
    trailing = MODEL_TRAILING_FEATURES
    features = model.features
    predict = model.predictor()

    @F.arrow_udf("array<double>")
    def predict_recursively(
        recent_sales: pa.Array, known_features: pa.Array
    ) -> pa.Array:
        sales = list(list_column_to_matrix(recent_sales, trailing.reach).T)
        for day_features in np.split(
            list_column_to_matrix(
                known_features, horizon * len(_KNOWN_FUTURE_FEATURES)
            ).T,
            horizon,
        ):
            values = dict(zip(_KNOWN_FUTURE_FEATURES, day_features, strict=True))
            values.update(trailing.derive(lambda offset: sales[-offset], np.sqrt))
            matrix = np.stack(
                [values[name] for name in features], axis=1, dtype=np.float32
            )
            sales.append(predict(matrix))
        return matrix_to_list_column(np.column_stack(sales[-horizon:]))

    def get_known_features(day: Column) -> Column:
        values = calendar_features(history.date_on(day))
        values["sell_price"] = history.price_on(day)
        return F.array(
            *[values[name].cast("double") for name in _KNOWN_FUTURE_FEATURES]
        )

    def map_days(days: range, func: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(days[0]), F.lit(days[-1])), func)

    recent_sales = map_days(
        range(history_length - trailing.reach, history_length), history.sales_on
    ).cast("array<double>")
    return predict_recursively(
        recent_sales,
        F.flatten(
            map_days(
                range(history_length, history_length + horizon), get_known_features
            )
        ),
    )


def forecast_ahead(inputs: RawInputs, model: Forecaster, days: int = 28) -> DataFrame:
    """Return the features and prediction for each series and ``horizon`` from 1 to ``days``.

    A forecast stops before the first day with a missing feature, such as a week without a price.
    Only the last few day columns are read and the series are independent, so all horizons are
    computed in one pass instead of one Spark job per day.
    """
    if days < 1:
        raise ValueError("Forecast at least one day ahead.")
    dated_days = [
        day for day in get_ordered_days(inputs.sales, inputs.calendar) if day.date
    ]
    if not dated_days:
        raise ValueError("The sales history has no dated day to go on from.")
    lookback_days = dated_days[-MODEL_TRAILING_FEATURES.reach :]
    last_date = dated_days[-1].date
    history = build_priced_history(
        inputs, lookback_days + _get_future_days(inputs.calendar, last_date, days)
    )

    actual_sales = F.slice(UNITS, 1, len(lookback_days)).cast("array<double>")
    extended_sales = F.concat(
        actual_sales, _predict_horizon(history, model, len(lookback_days), days)
    )
    features_df = scorable_days(
        replace(history, frame=history.frame.withColumn(UNITS, extended_sales))
    )
    return features_df.filter((F.col("date") > last_date) & F.isnotnull(TARGET)).select(
        *SERIES_KEY,
        F.datediff("date", F.lit(last_date)).alias("horizon"),
        "date",
        *MODEL_FEATURES,
        F.col(TARGET).alias(PREDICTION),
    )
