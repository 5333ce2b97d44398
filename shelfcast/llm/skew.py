"""Window aggregations and joins for skewed keys.

A plain window or join sends all rows for a key to one task. These functions use map-side
aggregation and spread hot keys across many tasks. They use only built-in expressions. Keys must not
be null; wrap a nullable key in a struct or a hash.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import fits_broadcast, unique_column_name, materialise

_MIN_FAN_OUT = 64

# Maximum number of 64-bit rows in a Bloom filter, regardless of the number of keys.
SIEVE_ROWS = 2**20


def num_salt_buckets(frame: DataFrame) -> int:
    """Return the number of salt buckets for a hot key, at least one per shuffle partition."""
    return max(
        int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_FAN_OUT
    )


def _add_salt(rows: DataFrame, spread_by: Column | str) -> tuple[DataFrame, str]:
    salt_col = unique_column_name(rows, "salt")
    return (
        rows.withColumn(
            salt_col, F.pmod(F.hash(spread_by), F.lit(num_salt_buckets(rows)))
        ),
        salt_col,
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    having: str = "true",
    **values: Column,
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    Aggregates are replicated only for the salts present in a group, so small groups add no
    overhead. ``spread_by`` determines the salt and must vary within a group.
    """
    salted, salt_col = _add_salt(rows, spread_by)
    agg_exprs = [value.alias(name) for name, value in values.items()]
    groups = (
        salted.groupBy(*keys)
        .agg(F.collect_set(salt_col).alias(salt_col), *agg_exprs)
        .filter(having)
    )
    return salted.join(
        groups.withColumn(salt_col, F.explode(salt_col)), [*keys, salt_col]
    ).drop(salt_col)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
    entries: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key.

    ``entries`` is the table size, measured in narrow rows. Uses a broadcast join if the table is
    known to be small, and a salted join otherwise.
    """
    if entries is not None and fits_broadcast(entries):
        return rows.join(F.broadcast(table), key, how)
    salted, salt_col = _add_salt(rows, spread_by)
    salted_lookup = salted.select(key, salt_col).distinct().join(table, key)
    return salted.join(salted_lookup, [key, salt_col], how).drop(salt_col)


def with_preceding_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    stretch: str,
    order: Sequence[str],
    value: Column | str,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``preceding``, the ``aggregate`` of ``value`` over all earlier rows with the same key.

    ``stretch`` names a range bucket column, which must be non-decreasing along ``order``. Each
    bucket of a key is windowed separately, and ``combine`` merges the result with the aggregate of
    the preceding buckets. Either argument to ``combine`` may be null.
    """

    def preceding_window(partition_by: Sequence[str], order_by: Sequence[str]):
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    bucket_keys = [*keys, stretch]
    prefix_aggregates = (
        rows.groupBy(*bucket_keys)
        .agg(aggregate(value).alias("preceding"))
        .withColumn(
            "preceding", aggregate("preceding").over(preceding_window(keys, [stretch]))
        )
        .filter(F.isnotnull("preceding"))
    )
    preceding = combine(
        F.col("preceding"), aggregate(value).over(preceding_window(bucket_keys, order))
    )
    return rows.join(prefix_aggregates, bucket_keys, "left").withColumn(
        "preceding", preceding
    )


def with_prefix_sums(
    rows: DataFrame, order: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add a global exclusive prefix sum of each value, without a single-partition sort.

    Rows are range-partitioned by ``order``, which must have no ties. Only the partition totals are
    combined in a single task, one row per shuffle partition.
    """
    partition_col = unique_column_name(rows, "stretch")
    offsets_col = unique_column_name(rows, "carried")
    partitioned = rows.repartitionByRange(*order).withColumn(
        partition_col, F.spark_partition_id()
    )
    partitioned = materialise(partitioned, "ranges")
    offset_window = Window.orderBy(partition_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_window = offset_window.partitionBy(partition_col).orderBy(*order)
    offset_exprs = [
        F.sum(F.sum(value)).over(offset_window).alias(name)
        for name, value in values.items()
    ]
    offsets = partitioned.groupBy(partition_col).agg(
        F.struct(*offset_exprs).alias(offsets_col)
    )
    prefix_sums = {
        name: F.zeroifnull(F.col(offsets_col)[name])
        + F.zeroifnull(F.sum(value).over(row_window))
        for name, value in values.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), partition_col)
        .withColumns(prefix_sums)
        .drop(partition_col, offsets_col)
    )


def apply_bloom_filter(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key may be in ``filter_keys``, without shuffling ``rows``.

    The Bloom filter has no false negatives, but its size is bounded and its false positive rate
    climbs beyond roughly ten million keys, so it must be followed by an exact join.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SIEVE_ROWS))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(key, F.lit(seed)), 64)
        )
        for seed in (1, 2)
    )
    mask = first_bit.bitwiseOR(second_bit)
    slot_col = unique_column_name(rows, "slot")
    bits_col = unique_column_name(rows, "bits")
    bloom_filter = filter_keys.groupBy(slot.alias(slot_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    might_contain = (slot == F.col(slot_col)) & (
        F.col(bits_col).bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")
