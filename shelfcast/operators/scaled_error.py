"""Weighted root mean squared scaled error (RMSSE) across the store and product hierarchies.

Absolute error on sparse demand favours forecasting zero. RMSSE instead scales a group's squared
error by the day-to-day variation in its sales. Groups are weighted by recent revenue.

Each series is one row with an array of dated *facts*: units sold for each day of history and the
error for each scored day. Individual series are scored on these arrays, avoiding a shuffle of
daily rows. For higher levels, series are repartitioned before the arrays are exploded, and their
facts are then summed by date within each partition.
"""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY
from shelfcast.operators.accuracy import scored_runs
from shelfcast.operators.history import UNITS, SeriesHistory, tasks_for
from shelfcast.operators.stacking import union_all
from shelfcast.sources.workspace import checkpointed

WEIGHT_DAYS = 28

_LOCATION_LEVELS = {"all": None, "state": "state_id", "store": "store_id"}
_PRODUCT_LEVELS = {
    "all": None,
    "category": "cat_id",
    "department": "dept_id",
    "item": "item_id",
}
_LEVEL_COLUMNS = ("location_level", "product_level")


def _fact_struct(scored: bool, date: Column, amount: Column, revenue: Column) -> Column:
    fields = {
        "scored": F.lit(scored),
        "date": date,
        "amount": amount,
        "revenue": revenue,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _scored_series(forecasts: DataFrame, history: SeriesHistory) -> DataFrame:
    """Return one row per model and scored series, with its history arrays and ``errors``."""
    errors = (
        scored_runs(forecasts)
        .groupBy("model_name", *SERIES_KEY)
        .agg(
            F.collect_list(
                _fact_struct(True, F.col("date"), F.col("error"), F.lit(0.0))
            ).alias("errors")
        )
    )
    return checkpointed(history.frame.join(errors.hint("merge"), list(SERIES_KEY)))


def _series_facts(
    series: DataFrame, history: SeriesHistory, weight_days: int
) -> DataFrame:
    """Return the ID columns and ``facts`` array of each scored series."""

    def build_fact(units: Column, day: Column) -> Column:
        revenue = F.when(
            day >= history.dated_days - weight_days, units * history.price_on(day)
        )
        return _fact_struct(
            False,
            history.date_on(day),
            F.zeroifnull(units) * 1.0,
            F.zeroifnull(revenue),
        )

    facts = F.concat(
        F.transform(F.slice(UNITS, 1, history.dated_days), build_fact), "errors"
    )
    id_columns = filter(None, [*_LOCATION_LEVELS.values(), *_PRODUCT_LEVELS.values()])
    return series.select("model_name", *id_columns, facts.alias("facts"))


def _sum_daily_facts(facts: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("amount", "revenue"))
    return facts.groupBy("model_name", *keys, "scored", "date").agg(*sums)


def _group_facts(
    daily: DataFrame, level_pairs: Iterable[tuple[str, str]], *partition_keys: str
) -> DataFrame:
    """Roll up daily totals to one row per model and group at each (location, product) level.

    Avoids a shuffle if ``daily`` is partitioned by ``partition_keys`` and no group spans multiple
    values of those keys.
    """

    def build_group_key(location_level: str, product_level: str) -> Column:
        names = _LOCATION_LEVELS[location_level], _PRODUCT_LEVELS[product_level]
        ids = [F.col(name) if name else F.lit("") for name in names]
        levels = (
            F.lit(level).alias(name)
            for level, name in zip((location_level, product_level), _LEVEL_COLUMNS)
        )
        return F.struct(
            *levels, ids[0].alias("location_id"), ids[1].alias("product_id")
        )

    exploded = daily.withColumn(
        "group", F.explode(F.array(*(build_group_key(*pair) for pair in level_pairs)))
    )
    facts = F.sort_array(
        F.collect_list(F.struct("scored", "date", "amount", "revenue"))
    )
    keys = [*partition_keys, "group"]
    groups = (
        _sum_daily_facts(exploded, *keys)
        .groupBy("model_name", *keys)
        .agg(facts.alias("facts"))
    )
    return groups.select(
        "model_name", *(f"group.{name}" for name in _LEVEL_COLUMNS), "facts"
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _mean_square(values: Column) -> Column:
    return F.try_divide(
        _array_sum(F.transform(values, lambda value: value * value)), F.size(values)
    )


def _mean_squared_diff(units: Column) -> Column:
    """Return the mean squared day-to-day difference, starting from the first sale.

    Returns null if that period has fewer than two days.
    """

    def build_state(previous: Column, count: Column, sum_squares: Column) -> Column:
        return F.struct(
            previous.alias("last"), count.alias("steps"), sum_squares.alias("squares")
        )

    def update_state(acc: Column, value: Column) -> Column:
        diff = value - acc["last"]
        first_state = build_state(F.when(value != 0, value), F.lit(0), F.lit(0.0))
        next_state = build_state(value, acc["steps"] + 1, acc["squares"] + diff * diff)
        return F.when(diff.isNull(), first_state).otherwise(next_state)

    initial = build_state(F.lit(None).cast("double"), F.lit(0), F.lit(0.0))
    return F.aggregate(
        units,
        initial,
        update_state,
        lambda acc: F.try_divide(acc["squares"], acc["steps"]),
    )


def hierarchy_errors(
    forecasts: DataFrame, history: SeriesHistory, weight_days: int = WEIGHT_DAYS
) -> DataFrame:
    """Compute the revenue-weighted mean RMSSE per model, location level and product level.

    A group consists of a model's scored series that share a location and product. Its RMSSE is
    sqrt(mean squared daily error / mean squared day-to-day sales difference). A group is included
    only if its sales vary and it had revenue in the last ``weight_days`` days of the history.
    """
    series = _scored_series(forecasts, history)
    num_partitions = tasks_for(series.sparkSession, series.count() * history.dated_days)

    def sum_by_day(df: DataFrame, *keys: str) -> DataFrame:
        facts = _series_facts(df, history, weight_days)
        return _sum_daily_facts(
            facts.select("model_name", *keys, F.inline_outer("facts")), *keys
        )

    # Range partitioning co-locates a store's departments but can still split a large store.
    dept_keys = ("state_id", "store_id", "cat_id", "dept_id")
    dept_daily = sum_by_day(
        series.repartitionByRange(num_partitions, "model_name", *dept_keys, "item_id"),
        *dept_keys,
    )
    dept_daily_by_store = dept_daily.repartition(
        num_partitions, "model_name", "store_id"
    )
    item_daily = sum_by_day(
        series.repartition(num_partitions, "model_name", "item_id"),
        "item_id",
        "state_id",
    )
    store_item_facts = _series_facts(series, history, weight_days).withColumns(
        {"location_level": F.lit("store"), "product_level": F.lit("item")}
    )
    rollup_levels = ("all", "category", "department")
    groups = union_all(
        [
            _group_facts(dept_daily, product(("all", "state"), rollup_levels)),
            _group_facts(
                dept_daily_by_store, product(("store",), rollup_levels), "store_id"
            ),
            _group_facts(item_daily, [("all", "item"), ("state", "item")], "item_id"),
            store_item_facts.select("model_name", *_LEVEL_COLUMNS, "facts"),
        ]
    )
    metrics = F.struct(
        _mean_square(F.filter("facts", lambda fact: fact["scored"])["amount"]).alias(
            "miss"
        ),
        _mean_squared_diff(
            F.filter("facts", lambda fact: ~fact["scored"])["amount"]
        ).alias("scale"),
        _array_sum(F.col("facts.revenue")).alias("weight"),
    )
    weighted_rmsse = F.sum(
        F.col("weight") * F.sqrt(F.col("miss") / F.col("scale"))
    ) / F.sum("weight")
    return (
        groups.select("model_name", *_LEVEL_COLUMNS, F.inline_outer(F.array(metrics)))
        .filter("scale > 0 AND weight > 0")
        .groupBy("model_name", *_LEVEL_COLUMNS)
        .agg(F.count("*").alias("group_count"), weighted_rmsse.alias("scaled_error"))
    )
