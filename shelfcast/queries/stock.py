"""Jobs for forecast-based inventory planning and stock recommendation lookups."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import PREDICTION, SERIES_DAY_KEY
from shelfcast.defaults import (
    HOLDING_COST_RATE,
    LOST_MARGIN_RATE,
    SCORING_DEPTH,
    SCORING_ROUNDS,
)
from shelfcast.functions.stock import Costs
from shelfcast.models.boosting import scoring_model
from shelfcast.operators import recommendations, stock
from shelfcast.plans import stages
from shelfcast.plans.chain import run_pipeline
from shelfcast.queries._shared import raw_inputs
from shelfcast.sources.tables import RetailTables
from shelfcast.sources.workspace import new_scratch_path

_FORECAST_ROW = ("forecast_id", *SERIES_DAY_KEY)


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return RetailTables(spark, data_dir).forecasts()


def raw_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable pipeline for all states, using the 7-day rolling mean as the forecast."""
    return run_pipeline(
        raw_inputs(spark, data_dir), new_scratch_path(spark, "chain"), state=None
    )


def trained_recommendations(
    spark: SparkSession,
    data_dir: str,
    rounds: int = SCORING_ROUNDS,
    max_depth: int = SCORING_DEPTH,
) -> DataFrame:
    """Run the resumable pipeline for the default state, forecasting with boosted trees."""
    inputs = raw_inputs(spark, data_dir)
    folder = new_scratch_path(spark, "trained-chain")
    estimator = scoring_model(rounds, max_depth)
    return run_pipeline(
        inputs, folder, estimator=estimator, keep=(stock.DEMAND_STD_COLUMN,)
    )


def service_level_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock at a service level of about 95% for each external forecast."""
    stock_df = stock.add_service_level_stock(_read_forecasts(spark, data_dir))
    return stock_df.select(*_FORECAST_ROW, PREDICTION, "recommended_stock")


def multiplier_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock as predicted sales plus a 20% buffer for each external forecast."""
    stock_df = stock.add_multiplier_stock(_read_forecasts(spark, data_dir))
    return stock_df.select(*_FORECAST_ROW, PREDICTION, "recommended_stock")


def newsvendor_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock level that minimizes expected cost for each external forecast."""
    plan_df = stock.plan_inventory(_read_forecasts(spark, data_dir))
    return plan_df.select(*_FORECAST_ROW, PREDICTION, "optimized_inventory")


def critical_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the critical ratio and safety factor for each external forecast, where defined."""
    plan_df = stock.plan_inventory(_read_forecasts(spark, data_dir))
    return plan_df.select(
        *_FORECAST_ROW, "sell_price", "critical_ratio", "safety_factor_z"
    )


def inventory_plan(
    spark: SparkSession,
    data_dir: str,
    plan_path: str | None = None,
    holding_cost_rate: float = HOLDING_COST_RATE,
    lost_margin_rate: float = LOST_MARGIN_RATE,
) -> DataFrame:
    """Build and write the newsvendor inventory plan from the external forecasts."""
    forecast_path = RetailTables(spark, data_dir).path("outside_forecasts")
    cost_rates = Costs(holding_cost_rate, lost_margin_rate)
    return stages.write_plan(
        spark, forecast_path, plan_path or new_scratch_path(spark, "plan"), cost_rates
    )


def latest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recommended stock per store and item from the latest inventory plan rows."""
    folder = new_scratch_path(spark, "planning")
    inventory_plan(spark, data_dir, f"{folder}/plan")
    return stages.write_recommendations(
        spark, f"{folder}/plan", f"{folder}/recommendations"
    )


def recommendation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored recommendation for each logged request, flagging unknown series."""
    requests_df = RetailTables(spark, data_dir).stock_requests()
    return recommendations.lookup_recommendations(
        requests_df, latest_recommendations(spark, data_dir)
    )


def hot_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: store and item pairs that account for at least 0.5% of all requests."""
    return recommendations.frequent_requests(
        RetailTables(spark, data_dir).stock_requests()
    )


def store_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate recommended stock units and retail value by store and category."""
    tables = RetailTables(spark, data_dir)
    plan_df = stock.plan_inventory(tables.forecasts())
    return recommendations.stock_value(plan_df, tables.sales_wide())


def cost_scenario_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total stock per store under each planning cost scenario."""
    tables = RetailTables(spark, data_dir)
    return stock.compare_scenarios(tables.forecasts(), tables.cost_scenarios())


def stock_policy_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the costs of the three stock policies against actual sales."""
    return stock.policy_costs(_read_forecasts(spark, data_dir))


def empirical_safety_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the safety factor per model and store from observed forecast errors."""
    return stock.empirical_safety_factor(_read_forecasts(spark, data_dir))
