"""Feature drift between a model's training data and recent data."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.workspace import checkpointed

DRIFT_FEATURES = (
    "lag_1",
    "lag_7",
    "lag_28",
    "rolling_mean_7",
    "rolling_std_7",
    "sell_price",
)

_NUM_BINS = 10

# Round before binning so that floating-point noise can't put equal values in different bins.
_DECIMALS = 6


def _value_counts(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Count rows per key, feature and value. Rounding is slow, so it runs after the aggregation."""
    wide_df = df.select(*keys, *(F.col(name).cast("double") for name in features))
    long_df = wide_df.unpivot(list(keys), list(features), "feature", "value")
    counts = long_df.groupBy(*long_df.columns).count()
    return counts.withColumn("value", F.round("value", _DECIMALS))


def _decile_edges(counts: DataFrame) -> DataFrame:
    """Return each feature's deciles: the smallest values with 10% to 90% of rows at or below them.

    The cumulative count is exact. It is computed in parallel within narrow value buckets, then
    offset by the total count of all lower buckets.
    """
    bucketed = counts.withColumn(
        "range", F.floor(F.signum("value") * F.log1p(F.abs("value")) * 256)
    )
    feature_window = Window.partitionBy("feature")
    bucket_offsets = (
        bucketed.groupBy("feature", "range")
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "below", F.sum("size").over(feature_window.orderBy("range")) - F.col("size")
        )
        .withColumn("total", F.sum("size").over(feature_window))
    )
    bucket_running_count = F.sum("count").over(
        Window.partitionBy("feature", "range").orderBy("value")
    )
    edges = [
        F.min(
            F.when(
                F.col("reached") * _NUM_BINS >= F.col("total") * decile, F.col("value")
            )
        )
        for decile in range(1, _NUM_BINS)
    ]
    return (
        bucketed.join(bucket_offsets, ["feature", "range"])
        .withColumn("reached", F.col("below") + bucket_running_count)
        .groupBy("feature")
        .agg(F.array(*edges).alias("edges"))
    )


def _bin_proportions(
    counts: DataFrame, edges: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Compute the proportion of rows in each bin, with add-one smoothing to avoid zeros."""
    edges_below = [
        (F.col("edges")[k] < F.col("value")).cast("int") for k in range(_NUM_BINS - 1)
    ]

    def smoothed_proportion(bin_index: int) -> Column:
        row_count = F.sum(
            F.when(F.col("bin") == bin_index, F.col("count")).otherwise(0)
        )
        return (row_count + 1) / (F.sum("count") + _NUM_BINS)

    return (
        counts.join(F.broadcast(edges), "feature")
        .withColumn("bin", reduce(add, edges_below))
        .groupBy(*keys, "feature")
        .agg(
            F.sum("count").alias(f"{prefix}_rows"),
            F.array(*map(smoothed_proportion, range(_NUM_BINS))).alias(
                f"{prefix}_shares"
            ),
        )
    )


def compute_weekly_drift(
    train_df: DataFrame, recent_df: DataFrame, features: Sequence[str] = DRIFT_FEATURES
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and ``wm_yr_wk`` of ``recent_df``.

    Bins are the deciles of ``train_df``; if it is empty, so is the result. A PSI below 0.1 is
    commonly considered stable, and one above 0.25 a reason to retrain. The features must not be
    null. The broadcast tables have one row per feature.
    """
    train_counts = checkpointed(_value_counts(train_df, [], features))
    edges = checkpointed(_decile_edges(train_counts))
    train_proportions = _bin_proportions(train_counts, edges, [], "train")
    weekly_proportions = _bin_proportions(
        _value_counts(recent_df, ["wm_yr_wk"], features), edges, ["wm_yr_wk"], "week"
    )
    psi_terms = F.zip_with(
        "week_shares", "train_shares", lambda a, b: (a - b) * F.log(a / b)
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    return weekly_proportions.join(F.broadcast(train_proportions), "feature").select(
        "wm_yr_wk", "feature", "train_rows", "week_rows", psi.alias("stability_index")
    )
