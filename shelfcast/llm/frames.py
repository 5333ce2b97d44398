"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arrays import quoted
from shelfcast.sources.parquet import write_table
from shelfcast.sources.workspace import new_scratch_path

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Narrow tables (a few numeric columns) are broadcast up to this row count and shuffled above it.
MAX_BROADCAST_ROWS = 1_000_000


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quoted(name))


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``frame``."""
    existing_names = {col_name.lower() for col_name in frame.columns}
    while name in existing_names:
        name += "_"
    return name


def materialise(frame: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so it is computed once and survives executor loss."""
    return write_table(frame, new_scratch_path(frame.sparkSession, label))


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a narrow, materialised table and add a broadcast hint if it is small enough."""
    return F.broadcast(table) if fits_broadcast(table.count()) else table


def exclude_ids(docs: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Anti-join ``docs`` against the single-column ``ids``. Rows with a null id are kept."""
    join_key = unique_column_name(docs, "listed")
    excluded_ids = broadcast_if_small(ids.toDF(join_key))
    return docs.join(excluded_ids, column(id_column) == F.col(join_key), "left_anti")


def deduplicate_by_id(docs: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id, chosen deterministically. All rows with a null id are kept.

    Duplicate detection reads only the id column, and only rows with duplicate ids are shuffled.
    """
    ids = docs.select(column(id_column).alias("id")).dropna()
    duplicate_ids = materialise(
        ids.groupBy("id").count().filter("count > 1").select("id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return docs
    join_key = unique_column_name(docs, "listed")
    rank_column = unique_column_name(docs, "place")
    ids_match = column(id_column) == F.col(join_key)
    duplicates = docs.join(
        broadcast_if_small(duplicate_ids.toDF(join_key)), ids_match, "left_semi"
    )
    row_hash = F.xxhash64(F.to_json(F.struct(*map(column, docs.columns))))
    window = Window.partitionBy(column(id_column)).orderBy(row_hash)
    deduped = duplicates.withColumn(rank_column, F.row_number().over(window)).filter(
        F.col(rank_column) == 1
    )
    return exclude_ids(docs, duplicate_ids, id_column).union(deduped.drop(rank_column))
