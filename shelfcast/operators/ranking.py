"""Row numbering and deduplication to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import ColumnOrName
from shelfcast.sources.workspace import checkpointed


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, ordering by ``order_by`` descending with nulls last.

    Spark also applies the window group limit on the map side, so a skewed key shuffles only
    one row per input partition.
    """
    window = Window.partitionBy(*keys).orderBy(
        *[F.desc_nulls_last(name) for name in order_by]
    )
    ranked = df.withColumn("_age", F.row_number().over(window))
    return ranked.filter(F.col("_age") == 1).drop("_age")


def add_row_number_single_partition(
    df: DataFrame, *order_by: ColumnOrName
) -> DataFrame:
    """Add a 1-based row number as ``place``, using a single partition.

    Use only for DataFrames that don't grow with the data, such as one row per event or model.
    """
    return df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def add_row_number_distributed(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Add a 1-based row number as ``place`` to a DataFrame of any size.

    Each range partition is numbered independently, then offset by the row counts of preceding
    partitions. Checkpointing fixes the partition boundaries, which Spark chooses by sampling.
    """
    sorted_df = checkpointed(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    cumulative_count = F.sum("_size").over(Window.orderBy("_range"))
    offsets = partition_stats.select(
        "_range", (cumulative_count - F.col("_last")).alias("_shift")
    )
    row_num = (F.col("_serial") + F.col("_shift")).cast("int")
    # Safe to broadcast: there is only one offset per partition.
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, row_num.alias("place")
    )
