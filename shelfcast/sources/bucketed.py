"""Bucketed Parquet tables that let downstream jobs avoid a shuffle.

The files are plain Parquet that any reader can use. Spark reads bucketing metadata only from its
catalog, so the bucket spec is stored in a sidecar file and an external table is registered
temporarily for each read or write. Dropping that table does not delete the files.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.functions.arrays import quoted
from shelfcast.sources import files
from shelfcast.sources.parquet import (
    MAX_WRITERS_KEY,
    at_least,
    read_table,
    table_writer,
)
from shelfcast.sources.schemas import require_columns

_LAYOUT = "_BUCKETS.json"
_MAX_BUCKETS = "spark.sql.sources.bucketing.maxBuckets"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

log = logging.getLogger(__name__)


def _opened(spark: SparkSession, register: Callable[[str], object]) -> DataFrame:
    """Call ``register`` with a temporary name, load the table, then drop its catalog entry."""
    table_name = f"shelfcast_{uuid.uuid4().hex}"
    register(table_name)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def write_bucketed(
    frame: DataFrame, path: str, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Write a table like ``write_table``, with one file per hash bucket of ``keys``.

    A DataFrame that is already partitioned this way is written without a shuffle. Upstream
    shuffles use at least one partition per bucket, so task size doesn't grow with the table.
    """
    spark = frame.sparkSession
    writer = table_writer(frame.repartition(buckets, *keys), path).bucketBy(
        buckets, *keys
    )
    # Each task holds a single bucket, so enable concurrent writers to skip the sort by bucket ID.
    with at_least(
        spark, {_MAX_BUCKETS: buckets, _SHUFFLE_PARTITIONS: buckets, MAX_WRITERS_KEY: 2}
    ):
        df = _opened(
            spark, writer.option("path", files.qualify_path(spark, path)).saveAsTable
        )
    layout = {
        "schema": frame.schema.jsonValue(),
        "keys": list(keys),
        "buckets": buckets,
    }
    files.write_record_atomically(spark, f"{path}/{_LAYOUT}", layout)
    return df


def get_bucket_count(spark: SparkSession, path: str) -> int:
    """Return the bucket count of a table written by :func:`write_bucketed`."""
    return files.read_record(spark, f"{path}/{_LAYOUT}")["buckets"]


def read_bucketed(
    spark: SparkSession,
    path: str,
    what: str = "the table",
    required: Iterable[str] = (),
) -> DataFrame:
    """Read a table like ``read_table``, restoring its bucketing metadata if it has any.

    Falls back to a plain Parquet read if the session cannot create tables or the bucket count
    exceeds its limit.
    """
    if not files.exists(spark, f"{path}/{_LAYOUT}"):
        return read_table(spark, path, what, required)
    layout = files.read_record(spark, f"{path}/{_LAYOUT}")
    schema_ddl = StructType.fromJson(layout["schema"]).toNullable().toDDL()
    bucket_keys = ", ".join(map(quoted, layout["keys"]))
    num_buckets = int(layout["buckets"])

    def register_table(table_name: str) -> None:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet"
            f" CLUSTERED BY ({bucket_keys}) INTO {num_buckets} BUCKETS LOCATION :location",
            args={"location": files.qualify_path(spark, path)},
        )

    try:
        return require_columns(
            _opened(spark, register_table), required, f"{what} at {path}"
        )
    except (PySparkException, Py4JJavaError) as exc:
        log.warning("Reading %s without its buckets: %s", path, exc)
        return read_table(spark, path, what, required)
