"""Current stock recommendations for each store and item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import defaults
from shelfcast.columns import PREDICTION, SERIES_KEY, SERIES_DAY_KEY, TARGET
from shelfcast.functions.dates import format_midnight_timestamp, truncate_to_utc_hour
from shelfcast.functions.numbers import total
from shelfcast.operators.joins import salted_left_join
from shelfcast.operators.ranking import get_latest_records
from shelfcast.sources.workspace import checkpointed

PLAN_COLUMNS = (*SERIES_DAY_KEY, TARGET, PREDICTION, "optimized_inventory")


def get_latest_plan(plan: DataFrame) -> DataFrame:
    """Return the latest plan row per series, breaking date ties by ``forecast_id`` if present."""
    return get_latest_records(
        plan,
        SERIES_KEY,
        [name for name in ("date", "forecast_id") if name in plan.columns],
    )


def build_recommendations(
    plan: DataFrame,
    keep: tuple[str, ...] = (),
    action_template: str = defaults.ACTION_TEMPLATE,
) -> DataFrame:
    """Build one recommendation per series, appending the ``keep`` columns from its plan row.

    If the latest row's stock is null, so is the recommended stock. Falling back to an older
    value would make stale data look current.
    """
    stock = F.col("optimized_inventory")
    return get_latest_plan(plan).select(
        *SERIES_KEY,
        format_midnight_timestamp("date").alias("date_consulted"),
        F.col(TARGET).cast("double").alias("historical_sales_sample"),
        F.bround(PREDICTION, 2).alias(PREDICTION),
        stock.alias("optimized_inventory_to_stock"),
        F.when(stock.isNotNull(), F.format_string(action_template, stock)).alias(
            "business_action"
        ),
        *keep,
    )


def format_responses(recommendations: DataFrame) -> DataFrame:
    """Format recommendations as client responses, nesting forecast and stock under ``metrics``."""
    metrics = F.struct(
        F.col(PREDICTION).alias("predicted_sales_next_day"),
        "optimized_inventory_to_stock",
    )
    base_columns = [*SERIES_KEY, "date_consulted", "historical_sales_sample"]
    return recommendations.select(
        *base_columns, metrics.alias("metrics"), "business_action"
    )


def filter_series(df: DataFrame, store_id: str, item_id: str) -> DataFrame:
    """Filter to one store and item. The predicate is pushed down when reading a stored table."""
    return df.filter((F.col("store_id") == store_id) & (F.col("item_id") == item_id))


def lookup_recommendations(
    requests: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Join distinct requests to recommendations. Unknown series get ``found`` false and nulls."""
    deduped = requests.select("request_id", *SERIES_KEY).distinct()
    lookup = recommendations.withColumn("found", F.lit(True))
    return salted_left_join(
        deduped, lookup, SERIES_KEY, spread_by=["request_id"]
    ).select(
        *deduped.columns,
        F.isnotnull("found").alias("found"),
        *recommendations.drop(*SERIES_KEY).columns,
    )


def stock_value(plan: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate the latest plan's stock units and retail value by store and category.

    ``catalogue`` maps each series to its ``cat_id``; unmatched series default to 'UNKNOWN'.
    """
    stock = F.col("optimized_inventory")
    return (
        get_latest_plan(plan)
        .join(catalogue.select(*SERIES_KEY, "cat_id"), list(SERIES_KEY), "left")
        .groupBy("store_id", F.coalesce("cat_id", F.lit("UNKNOWN")).alias("cat_id"))
        .agg(
            F.count("*").alias("series_count"),
            F.count_if(stock.isNull()).alias("unplanned_series"),
            total(stock).alias("total_stock"),
            total(stock * F.col("sell_price")).alias("stock_value"),
        )
    )


def frequent_requests(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the store-item pairs that account for at least ``min_share`` of distinct requests.

    Deduplication already requires a shuffle, after which exact counts cost no more than a sketch.
    """
    deduped = (
        requests.select("request_id", *SERIES_KEY)
        .dropna(subset=list(SERIES_KEY))
        .distinct()
    )
    counts = checkpointed(
        deduped.groupBy(*SERIES_KEY).agg(F.count("*").alias("request_estimate"))
    )
    total_requests = F.lit(counts.agg(total("request_estimate")).first()[0]).cast(
        "long"
    )
    frequent = counts.filter(
        F.try_divide("request_estimate", total_requests) >= min_share
    )
    return frequent.withColumn("total_requests", total_requests)


def hourly_traffic(requests: DataFrame, known_series: DataFrame) -> DataFrame:
    """Count requests, lookup misses and distinct matched series per UTC hour.

    Both inputs must be deduplicated. Requests are pre-aggregated by hour and series, so a hot
    key contributes only one row per hour to the join.
    """
    counts = requests.groupBy(
        truncate_to_utc_hour("requested_at").alias("hour_start"), *SERIES_KEY
    ).count()
    return (
        counts.join(
            known_series.withColumn("found", F.lit(True)), list(SERIES_KEY), "left"
        )
        .groupBy("hour_start")
        .agg(
            F.sum("count").alias("requests"),
            total(F.when(F.isnull("found"), F.col("count"))).alias("misses"),
            F.count("found").alias("series_found"),
        )
    )
