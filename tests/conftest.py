"""Shared Spark session and table fixtures."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.features import add_features, filter_labelled_rows
from shelfcast.operators.split import TimeSplit, split_by_time
from shelfcast.sources.tables import RetailTables
from shelfcast.sources.workspace import checkpointed
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A fractional-hour UTC offset exposes results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the supplied retail tables at the smallest scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small tables in which most rows are edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(awkward_dir, tmp_path_factory) -> str:
    """Directory of empty tables with the same schemas as the edge-case tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_dir).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), data_dir / path.name)
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> RetailTables:
    return RetailTables(spark, awkward_dir)


@pytest.fixture(scope="session")
def seasonal_rows(spark) -> DataFrame:
    """Labelled rows for 2 stores, 20 items and 400 days: baseline + weekend lift + uniform noise.

    The noise alone has a mean absolute error of 12/7, and the seasonal naive forecast about 2.3.
    """
    store = F.col("id") % 2
    item = F.floor(F.col("id") / 2) % 20
    date = F.date_add(
        F.lit("2015-01-01").cast("date"), F.floor(F.col("id") / 40).cast("int")
    )
    noise = F.pmod(F.xxhash64(store, item, date), F.lit(7)) - 3
    panel_df = spark.range(2 * 20 * 400).select(
        F.concat(F.lit("S"), store).alias("store_id"),
        F.concat(F.lit("I"), item).alias("item_id"),
        date.alias("date"),
        (5 + item + 6 * (F.weekday(date) >= 5).cast("int") + noise)
        .cast("int")
        .alias("sales"),
        (item + 1.0).alias("sell_price"),
    )
    return checkpointed(filter_labelled_rows(add_features(panel_df)))


@pytest.fixture(scope="session")
def seasonal(seasonal_rows) -> TimeSplit:
    return split_by_time(seasonal_rows)
