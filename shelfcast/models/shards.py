"""Training data as cached NumPy shards, for iterative algorithms that make hundreds of passes.

This is the only place where the library drops down to RDDs, for the same reason as MLlib: a pass
over a cached RDD needs no query planning or row conversion, which would otherwise cost several
times as much as the computation.

Rows are hash-partitioned into shards by series and date. Every shard is thus a uniform random
sample regardless of store skew, and is recomputed deterministically if its executor is lost.
Rows are shuffled in packed blocks, which avoids per-row shuffle and sort overhead.
Tree models need no random sample, and build their shards more cheaply with ``binning``.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_DAY_KEY, TARGET
from shelfcast.functions.numbers import ColumnOrName
from shelfcast.models.base import batches_by_rows, to_float_array, list_column_to_matrix

# A shard must be large enough to justify the task overhead, and small enough for any executor.
MIN_SHARD_ROWS = 5_000
MAX_SHARD_ROWS = 2_500_000

# Maximum number of partial results that a task or the driver receives in one reduction.
FAN_IN = 32

# For rows that are read many times, where repeated decompression can outweigh the computation.
# Data that spills to disk is still compressed.
UNCOMPRESSED = StorageLevel.MEMORY_AND_DISK_DESER

# Rows per chunk within a task, sized so that temporary arrays stay in the CPU cache.
_CHUNK_ROWS = 16_384

# Number of Arrow batches a task buffers before partitioning their rows into one block per shard.
_BATCHES_PER_DEAL = 32


def chunks(row_count: int, size: int = _CHUNK_ROWS) -> list[slice]:
    """Return slices that split ``row_count`` rows into chunks of at most ``size`` rows."""
    return [slice(start, start + size) for start in range(0, row_count, size)]


def shard_count(row_count: int, slots: int, max_rows: int = MAX_SHARD_ROWS) -> int:
    """Return a shard count that fills whole waves of ``slots`` tasks, within shard size limits."""
    waves = math.ceil(row_count / (slots * max_rows))
    return min(waves * slots, math.ceil(row_count / MIN_SHARD_ROWS))


@contextmanager
def cached(
    shards: RDD, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[RDD]:
    """Persist an RDD for the duration of the ``with`` block and unpersist it on exit."""
    try:
        yield shards.persist(level)
    finally:
        shards.unpersist()


def training_columns(rows: DataFrame, features: Sequence[ColumnOrName]) -> DataFrame:
    """Select a ``hash`` of series and date, and a ``values`` array of features, then sales."""
    values = to_float_array([*features, TARGET])
    return rows.select(
        F.xxhash64(*SERIES_DAY_KEY).alias("hash"), values.alias("values")
    )


def require_rows(row_count: int) -> None:
    """Raise ``ValueError`` if the training set is empty."""
    if not row_count:
        raise ValueError("There are no rows to train on.")


def require_finite(values: np.ndarray) -> None:
    """Raise ``ValueError`` if any value is infinite or NaN, which also represents null."""
    if not np.isfinite(values).all():
        raise ValueError("Training rows must not have missing or infinite values.")


def _pack_shard_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Pack ``(shard, hash, values)`` rows into per-shard blocks of hashes and value columns."""
    non_empty_batches = (batch for batch in batches if batch.num_rows)
    while buffered_batches := list(islice(non_empty_batches, _BATCHES_PER_DEAL)):
        shard_ids, hashes, value_lists = pa.Table.from_batches(buffered_batches).columns
        shard_ids, hashes = shard_ids.to_numpy(), hashes.to_numpy()
        values = list_column_to_matrix(value_lists.combine_chunks(), width)
        require_finite(values)
        order = shard_ids.argsort(kind="stable")
        unique_shard_ids, starts = np.unique(shard_ids[order], return_index=True)
        block_indices = np.split(order, starts[1:])
        yield pa.record_batch(
            {
                "shard": unique_shard_ids,
                "hashes": [hashes[indices].tobytes() for indices in block_indices],
                "values": [
                    values.take(indices, axis=0).T.tobytes()
                    for indices in block_indices
                ],
            }
        )


def build_training_shards(
    rows: DataFrame,
    features: Sequence[ColumnOrName],
    get_num_shards: Callable[[int], int],
) -> RDD:
    """Shard all rows into one ``(row hashes, feature matrix, sales)`` tuple per partition.

    ``get_num_shards`` maps the row count to the number of partitions.
    """
    row_count = rows.count()
    require_rows(row_count)
    width = len(features) + 1
    num_shards = get_num_shards(row_count)

    def unpack_blocks(
        packed_blocks: Iterable[tuple[int, bytes, bytes]],
    ) -> Iterator[tuple]:
        blocks = list(packed_blocks)
        if blocks:
            hashes = np.concatenate(
                [np.frombuffer(block[1], np.int64) for block in blocks]
            )
            values = np.concatenate(
                [
                    np.frombuffer(block[2], np.float32).reshape(width, -1).T
                    for block in blocks
                ]
            )
            blocks.clear()
            # Block order is nondeterministic, and neural network training depends on row order.
            order = hashes.argsort()
            matrix = np.ascontiguousarray(values[order, :-1])
            sales = values[order, -1]
            del values
            yield hashes[order].astype(np.uint32), matrix, sales

    shard_id = F.pmod(F.hash("hash"), F.lit(num_shards))
    partitioned_df = (
        training_columns(rows, features)
        .select(shard_id.alias("shard"), "*")
        .mapInArrow(
            partial(_pack_shard_blocks, width=width),
            "shard int, hashes binary, values binary",
        )
        .repartitionById(num_shards, "shard")
    )
    with batches_by_rows(rows.sparkSession):
        return partitioned_df.rdd.mapPartitions(unpack_blocks)


def sum_partials(partials: RDD) -> tuple:
    """Sum the per-shard tuples element-wise, using a tree reduction if there are many shards."""
    depth = max(math.ceil(math.log(partials.getNumPartitions(), FAN_IN)), 1)
    return partials.treeReduce(lambda a, b: tuple(x + y for x, y in zip(a, b)), depth)
