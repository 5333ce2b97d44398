"""Convert forecasts to stock quantities and evaluate them against actual sales.

Days are planned independently, with no lead time or inventory carryover.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfcast import defaults
from shelfcast.columns import PREDICTION, SERIES_DAY_KEY, TARGET
from shelfcast.functions import stock
from shelfcast.functions.arrays import literal_array, quoted
from shelfcast.functions.numbers import clip_at_zero, finite_or_null, total
from shelfcast.functions.stock import DEFAULT_COST_RATES, Costs
from shelfcast.operators.accuracy import scored_runs
from shelfcast.operators.profiling import FLOATING_TYPES
from shelfcast.operators.ranking import get_latest_records
from shelfcast.sources import schemas

DEMAND_STD_COLUMN = "rolling_std_7"
PLAN_INPUTS = (PREDICTION, DEMAND_STD_COLUMN, "sell_price")

SCENARIOS_PER_BLOCK = 10_000

_SCENARIO_METRICS = ("critical_ratio", "safety_factor_z")


def _newsvendor_quantity(safety_factor: Column | float) -> Column:
    return stock.newsvendor_stock(*PLAN_INPUTS, safety_factor)


def _add_recommended_stock(forecasts: DataFrame, quantity: Column) -> DataFrame:
    clipped = clip_at_zero(finite_or_null(PREDICTION))
    return forecasts.withColumns({PREDICTION: clipped, "recommended_stock": quantity})


def add_service_level_stock(
    forecasts: DataFrame, z: float = defaults.SERVICE_LEVEL_Z
) -> DataFrame:
    """Clip negative forecasts to 0 and add ``recommended_stock`` with a volatility-based buffer."""
    return _add_recommended_stock(
        forecasts, stock.service_level_stock(PREDICTION, DEMAND_STD_COLUMN, z)
    )


def add_multiplier_stock(
    forecasts: DataFrame, multiplier: float = defaults.STOCK_MULTIPLIER
) -> DataFrame:
    """Clip negative forecasts to 0 and add ``recommended_stock`` using a fixed multiplier."""
    return _add_recommended_stock(
        forecasts, stock.multiplier_stock(PREDICTION, multiplier)
    )


def plan_inventory(
    forecasts: DataFrame, costs: Costs = DEFAULT_COST_RATES
) -> DataFrame:
    """Compute the newsvendor stock quantity that minimises expected cost for each forecast row.

    Adds ``optimized_inventory``, plus ``critical_ratio`` and ``safety_factor_z`` rounded to three
    decimal places for display. All three are null for rows without a valid price. NaN and infinite
    values are replaced with null.
    """
    schemas.require_columns(forecasts, PLAN_INPUTS, "the forecast table")
    float_columns = [
        name for name, data_type in forecasts.dtypes if data_type in FLOATING_TYPES
    ]
    has_price = stock.has_valid_price("sell_price")
    return forecasts.withColumns(
        {
            **{name: finite_or_null(quoted(name)) for name in float_columns},
            "optimized_inventory": _newsvendor_quantity(costs.safety_factor),
            "critical_ratio": F.when(has_price, round(costs.critical_ratio, 3)),
            "safety_factor_z": F.when(has_price, round(costs.safety_factor, 3)),
        }
    )


@F.arrow_udf(
    StructType([StructField(name, DoubleType()) for name in _SCENARIO_METRICS])
)
def _critical_ratio_and_safety_factor(
    holding_rates: pa.Array, margin_rates: pa.Array
) -> pa.Array:
    rate_pairs = zip(holding_rates.to_pylist(), margin_rates.to_pylist())
    costs = [
        Costs(*rates) if stock.are_valid_rates(*rates) else None for rates in rate_pairs
    ]
    metrics = [
        (cost and cost.critical_ratio, cost and cost.safety_factor) for cost in costs
    ]
    return pa.array(metrics, pa.struct(dict.fromkeys(_SCENARIO_METRICS, pa.float64())))


def _cross_join_scenarios(forecasts: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Cross join forecasts with scenarios.

    A small scenario table is broadcast. Otherwise, both sides are hashed into buckets and
    replicated, so each (scenario bucket, forecast bucket) pair has its own join key.
    """
    scenario_buckets = max(math.ceil(scenarios.count() / SCENARIOS_PER_BLOCK), 1)
    forecast_buckets = (
        1
        if scenario_buckets == 1
        else forecasts.sparkSession.sparkContext.defaultParallelism
    )

    def bucket_and_replicate(
        df: DataFrame, keys: Sequence[str], bucket_column: str, replica_column: str
    ) -> DataFrame:
        num_buckets = {"block": scenario_buckets, "part": forecast_buckets}
        bucketed = df.withColumn(
            bucket_column, F.pmod(F.hash(*keys), F.lit(num_buckets[bucket_column]))
        )
        return bucketed.withColumn(
            replica_column,
            F.explode(literal_array(range(num_buckets[replica_column]), "int")),
        )

    keyed_scenarios = bucket_and_replicate(
        scenarios, ["scenario"], bucket_column="block", replica_column="part"
    )
    keyed_forecasts = bucket_and_replicate(
        forecasts, SERIES_DAY_KEY, bucket_column="part", replica_column="block"
    )
    return keyed_forecasts.join(
        keyed_scenarios.hint("broadcast" if scenario_buckets == 1 else "merge"),
        ["block", "part"],
    )


def compare_scenarios(forecasts: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compute total newsvendor stock per store for any number of cost scenarios.

    Uses only the latest forecast per series and day. A scenario's metrics are null unless both
    rates are positive. All scenarios are computed in one pass and summed before the shuffle.
    """
    metrics = _critical_ratio_and_safety_factor("holding_cost_rate", "lost_margin_rate")
    scenario_metrics = scenarios.select("scenario", metrics.alias("costs")).select(
        "scenario", "costs.*"
    )
    has_valid_rates = F.isnotnull("critical_ratio")
    return (
        _cross_join_scenarios(
            get_latest_records(forecasts, SERIES_DAY_KEY, ["forecast_id"]),
            scenario_metrics,
        )
        .withColumn("stock", _newsvendor_quantity(F.col("safety_factor_z")))
        .groupBy("scenario", "store_id", *_SCENARIO_METRICS)
        .agg(
            F.when(has_valid_rates, F.count("stock")).alias("planned_rows"),
            F.when(has_valid_rates, total("stock")).alias("total_stock"),
        )
    )


def policy_costs(forecasts: DataFrame, costs: Costs = DEFAULT_COST_RATES) -> DataFrame:
    """Compute overstock, shortage, service level and the resulting costs per model and policy."""
    policies = {
        "service_level": stock.service_level_stock(PREDICTION, DEMAND_STD_COLUMN),
        "multiplier": stock.multiplier_stock(PREDICTION),
        "newsvendor": _newsvendor_quantity(costs.safety_factor),
    }
    price = F.col("sell_price")
    overstock = clip_at_zero(F.col("stock") - F.col(TARGET))
    shortage = clip_at_zero(F.col(TARGET) - F.col("stock"))
    return (
        scored_runs(forecasts)
        .filter(finite_or_null(price) > 0)
        .withColumns(policies)
        .unpivot(
            ["model_name", TARGET, "sell_price"], list(policies), "policy", "stock"
        )
        .groupBy("model_name", "policy")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("stock").alias("units_stocked"),
            F.sum(overstock).alias("units_over"),
            F.sum(shortage).alias("units_short"),
            F.avg((shortage == 0).cast("int")).alias("covered_share"),
            F.sum(price * costs.holding_cost_rate * overstock).alias("holding_cost"),
            F.sum(price * costs.lost_margin_rate * shortage).alias("lost_margin"),
        )
    )


def empirical_safety_factor(
    forecasts: DataFrame, costs: Costs = DEFAULT_COST_RATES, accuracy: int = 2000
) -> DataFrame:
    """Estimate the z-score that would have met the critical ratio, per model and store.

    Actual errors have heavier tails than the normal distribution the plan assumes. The quantile
    comes from a mergeable sketch with a relative rank error of at most ``1 / accuracy``.
    """
    z_score = (F.col(TARGET) - clip_at_zero(PREDICTION)) / F.col(DEMAND_STD_COLUMN)
    return (
        scored_runs(forecasts)
        .filter(finite_or_null(DEMAND_STD_COLUMN) > 0)
        .groupBy("model_name", "store_id")
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx(z_score, costs.critical_ratio, accuracy).alias(
                "safety_factor"
            ),
        )
    )
