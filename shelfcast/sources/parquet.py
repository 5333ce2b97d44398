"""Read and write the Parquet tables passed between pipeline stages."""

import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shelfcast.sources.files import require_path, require_safe_to_overwrite
from shelfcast.sources.schemas import require_columns

# Spark never reads Parquet's size statistics, and they account for 10% of a panel write's cost.
WRITE_OPTIONS = {"compression": "snappy", "parquet.size.statistics.enabled": False}

# A task that writes fewer files than this limit skips sorting its rows by output file.
MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_SETTINGS_LOCK = threading.Lock()


@contextmanager
def at_least(spark: SparkSession, wanted: dict[str, int]) -> Iterator[None]:
    """Temporarily raise session configs to the given minimums, holding a lock for the block."""
    with _SETTINGS_LOCK:
        original_conf = {key: int(spark.conf.get(key)) for key in wanted}
        overridden_keys = [key for key in wanted if original_conf[key] < wanted[key]]
        try:
            for key in overridden_keys:
                spark.conf.set(key, wanted[key])
            yield
        finally:
            for key in overridden_keys:
                spark.conf.set(key, original_conf[key])


def read_table(
    spark: SparkSession,
    path: str,
    description: str = "the table",
    required: Iterable[str] = (),
) -> DataFrame:
    """Read a Parquet table, failing fast with the name of any missing path or required column."""
    df = spark.read.parquet(require_path(spark, path, description))
    return require_columns(df, required, f"{description} at {path}")


def table_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode Snappy Parquet writer, failing if ``path`` has unrelated files."""
    require_safe_to_overwrite(frame.sparkSession, path, own_names=r"part-.*\.parquet")
    return frame.write.format("parquet").options(**WRITE_OPTIONS).mode("overwrite")


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads the written files."""
    table_writer(frame, path).save(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
