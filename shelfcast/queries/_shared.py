"""Input and output helpers shared by the predefined jobs."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.features import build_features, labelled_days
from shelfcast.operators.history import build_priced_history
from shelfcast.operators.split import TimeSplit, split_by_time
from shelfcast.plans.stages import write_panel
from shelfcast.sources.parquet import write_table
from shelfcast.sources.tables import RawInputs, RetailTables
from shelfcast.sources.workspace import new_scratch_path

# Number of batches used to merge or stream a stored log, in arrival order.
NUM_BATCHES = 3


def raw_inputs(spark: SparkSession, data_dir: str) -> RawInputs:
    """Read the wide sales, calendar and price tables."""
    return RetailTables(spark, data_dir).raw_inputs()


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in shared storage and read it back."""
    return write_table(df, new_scratch_path(df.sparkSession, name))


def materialize_panel(spark: SparkSession, data_dir: str) -> str:
    """Write the panel for all states and return its path."""
    path = new_scratch_path(spark, "panel")
    write_panel(raw_inputs(spark, data_dir), path)
    return path


def materialize_features(spark: SparkSession, data_dir: str) -> str:
    """Write the full feature table for all states and return its path."""
    path = new_scratch_path(spark, "features")
    write_table(build_features(raw_inputs(spark, data_dir)), path)
    return path


def build_default_split(spark: SparkSession, data_dir: str) -> TimeSplit:
    """Split the labelled rows for all states into training and holdout sets.

    The split is read several times. Checkpointing only the per-series history arrays is enough:
    they are far smaller than the features, which can be recomputed without a shuffle.
    """
    history = build_priced_history(raw_inputs(spark, data_dir)).checkpointed()
    return split_by_time(labelled_days(history))
