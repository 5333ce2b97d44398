"""Discretise each feature into at most 256 quantile bins for histogram-based tree training.

Counts sum exactly, so trees are independent of partitioning and row order. Rows can therefore be
packed into blocks in their input partitions and shuffled only after binning. Each task processes
a bounded number of blocks at a time, regardless of partition size. Duplicate rows usually land
in the same shard, where training can aggregate them.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from shelfcast.models.base import batches_by_rows, list_column_to_matrix
from shelfcast.models.histograms import reduce_histograms
from shelfcast.models.shards import (
    UNCOMPRESSED,
    sum_partials,
    cached,
    chunks,
    require_finite,
    require_rows,
    shard_count,
    training_columns,
)
from shelfcast.sources.workspace import get_checkpoint_dir

MAX_BINS = 256

# Sized so a block fits in the CPU cache and a task can process one while the next is transferred.
# With nine features a block is just under 1 MiB; slightly more would double its JVM allocation.
BLOCK_ROWS = 60_000

# Rows to buffer when splitting a shard into blocks. This bounds task memory.
_RUN_ROWS = 40 * BLOCK_ROWS

# Rows to buffer before shuffling, so that each shard receives a reasonably large batch.
_DEALT_ROWS = 16 * BLOCK_ROWS

# Binned rows are small and cheap to aggregate, so it takes this many to amortise task startup.
MAX_BINNED_ROWS = 10_000_000

# Quantiles are computed from exact counts of values truncated to about three significant digits.
# Unlike a quantile sketch, these counts are independent of row order and partitioning.
_DROPPED_BITS = 13
_COARSE_VALUES = 2 ** (32 - _DROPPED_BITS)


@dataclass(frozen=True)
class BinnedRows:
    """Cached shards of ``(row hashes, bin matrix, sales)`` blocks, one byte per feature per row.

    A value's bin index exceeds ``b`` if and only if the value exceeds its feature's ``edges[b]``.
    """

    shards: RDD
    edges: Sequence[np.ndarray]
    mean_sales: float


def _quantise(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint32) >> _DROPPED_BITS


def _dequantise(quantised: np.ndarray) -> np.ndarray:
    return (quantised << _DROPPED_BITS).astype(np.uint32).view(np.float32)


def _compute_bin_edges(counts: np.ndarray, max_bins: int) -> np.ndarray:
    observed = np.flatnonzero(counts)
    values, inverse = np.unique(_dequantise(observed), return_inverse=True)
    split_indices = np.arange(len(values) - 1)
    if len(values) > max_bins:
        cum_counts = np.bincount(inverse, counts[observed]).cumsum()
        quantile_ranks = cum_counts[-1] * np.arange(1, max_bins) / max_bins
        split_indices = np.intersect1d(
            split_indices, np.searchsorted(cum_counts, quantile_ranks)
        )
    return values[split_indices] / 2 + values[split_indices + 1] / 2


def _batch_by_row_count(
    items: Iterable[tuple[int, object]], max_rows: int = BLOCK_ROWS
) -> Iterator[list]:
    """Group the items of ``(row count, item)`` pairs into batches of at most ``max_rows`` rows.

    An item that exceeds the limit forms its own batch.
    """
    batch, batch_rows = [], 0
    for row_count, item in items:
        if batch and batch_rows + row_count > max_rows:
            yield batch
            batch, batch_rows = [], 0
        if row_count:
            batch.append(item)
            batch_rows += row_count
    if batch:
        yield batch


def _encode(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode rows into blocks of row hashes and per-column distinct values and codes."""
    for batch_group in _batch_by_row_count(
        (batch.num_rows, batch) for batch in batches
    ):
        hashes, vectors = pa.Table.from_batches(batch_group).columns
        dictionaries, codes = [], []
        for column in np.ascontiguousarray(
            list_column_to_matrix(vectors.combine_chunks(), width).T
        ):
            encoded = pa.array(column.view(np.uint32)).dictionary_encode()
            values = encoded.dictionary.to_numpy().view(np.float32)
            require_finite(values)
            dictionaries.append(values.tobytes())
            codes.append(
                encoded.indices.to_numpy()
                .astype(np.min_scalar_type(len(values)))
                .tobytes()
            )
        hashes = hashes.to_numpy().astype(np.uint32).tobytes()
        yield pa.record_batch(
            {"hashes": [hashes], "values": [dictionaries], "codes": [codes]}
        )


def _decode_block(
    block: tuple,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    hashes, dictionaries, codes = block
    columns = []
    for value_bytes, code_bytes in zip(dictionaries, codes):
        values = np.frombuffer(value_bytes, np.float32)
        columns.append(
            (values, np.frombuffer(code_bytes, np.min_scalar_type(len(values))))
        )
    return np.frombuffer(hashes, np.uint32), columns


def _count_values(blocks: Iterable[tuple], feature_count: int) -> np.ndarray:
    counts = np.zeros((feature_count, _COARSE_VALUES), np.int64)
    for _, columns in blocks:
        for totals, (values, codes) in zip(counts, columns):
            np.add.at(totals, _quantise(values), np.bincount(codes))
    return counts


def _compute_bin_edges_and_sizes(
    encoded: RDD, feature_count: int, max_bins: int
) -> tuple[list, list]:
    """Compute each feature's bin edges and per-bin counts of quantised values in a single pass."""

    def build_histograms(blocks: Iterable[tuple]) -> Iterator[tuple[int, np.ndarray]]:
        return enumerate(_count_values(blocks, feature_count))

    def compute_bins(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        edges = _compute_bin_edges(counts, max_bins)
        observed = np.flatnonzero(counts)
        bins = np.searchsorted(edges, _dequantise(observed))
        return edges, np.bincount(bins, counts[observed]).astype(np.int64)

    sizes = dict.fromkeys(range(feature_count), _COARSE_VALUES)
    results = reduce_histograms(
        encoded.mapPartitions(lambda blocks: [blocks]),
        build_histograms,
        sizes,
        compute_bins,
    )
    return [results[feature][0] for feature in sizes], [
        results[feature][1] for feature in sizes
    ]


def most_predictive_column(columns: np.ndarray, sales: np.ndarray) -> int:
    """Return the index of the column whose bins explain the most variance in sales.

    Trees split on this column most often.
    """

    def variance_score(bins: np.ndarray) -> float:
        return (np.bincount(bins, sales) ** 2 / np.maximum(np.bincount(bins), 1)).sum()

    return int(np.argmax([variance_score(bins) for bins in columns]))


def _rebatch_into_blocks(pieces: Iterable[tuple]) -> Iterator[tuple]:
    """Rebatch a shard's variable-size ``(hashes, bin columns, sales)`` pieces into equal blocks.

    Similar rows are clustered together, so that most tree nodes can skip a block entirely.
    """
    for batch in _batch_by_row_count(
        ((len(piece[0]), piece) for piece in pieces), _RUN_ROWS
    ):
        hashes, columns, sales = (
            np.concatenate(parts, axis=-1) for parts in zip(*batch)
        )
        batch.clear()
        order = columns[most_predictive_column(columns, sales)].argsort(kind="stable")
        for chunk in chunks(len(order), BLOCK_ROWS):
            indices = order[chunk]
            yield hashes.take(indices), columns.take(indices, axis=1).T, sales.take(
                indices
            )


def _build_binned_shards(
    encoded: RDD, edges: Sequence[np.ndarray], sizes: Sequence[np.ndarray], shards: int
) -> RDD:
    """Bin rows and range-partition them into equal shards on the most evenly distributed feature.

    A row's hash determines its offset within its bin. This splits large bins evenly and is
    deterministic: a shard recomputed after executor loss gets the same rows in any read order.
    """
    partition_feature = min(range(len(edges)), key=lambda feature: sizes[feature].max())
    bin_sizes = sizes[partition_feature]
    row_count = sizes[partition_feature].sum()
    # Order bins round-robin so each shard gets both low and high bins, which balances the load.
    bin_order = np.argsort(np.arange(len(bin_sizes)) % shards, kind="stable")
    bin_offsets = bin_sizes[bin_order].cumsum()[bin_order.argsort()] - bin_sizes

    def bin_block(block: tuple) -> tuple[int, tuple]:
        hashes, (*features, (sales, sales_codes)) = block
        columns = np.empty((len(edges), len(hashes)), np.uint8)
        for column, feature_edges, (values, codes) in zip(columns, edges, features):
            column[:] = (
                np.searchsorted(feature_edges, values).astype(np.uint8).take(codes)
            )
        values, codes = features[partition_feature]
        bins = np.searchsorted(
            edges[partition_feature], _dequantise(_quantise(values))
        ).take(codes)
        positions = bin_offsets.take(bins) + (
            hashes * (bin_sizes / 2**32).take(bins)
        ).astype(np.int64)
        shard_ids = (positions * shards // row_count).astype(np.min_scalar_type(shards))
        return len(hashes), (shard_ids, hashes, columns, sales.take(sales_codes))

    def split_by_shard(blocks: Iterable[tuple]) -> Iterator[tuple]:
        for batch in _batch_by_row_count(map(bin_block, blocks), _DEALT_ROWS):
            shard_ids, *block = (
                np.concatenate(parts, axis=-1) for parts in zip(*batch)
            )
            by_shard = np.split(
                shard_ids.argsort(kind="stable"), np.bincount(shard_ids).cumsum()
            )
            for shard_id, indices in enumerate(by_shard):
                if len(indices):
                    yield shard_id, tuple(part.take(indices, axis=-1) for part in block)

    pieces = encoded.mapPartitions(split_by_shard).partitionBy(shards, int).values()
    return pieces.mapPartitions(_rebatch_into_blocks)


@contextmanager
def binned_rows(
    rows: DataFrame, features: Sequence[str], max_bins: int
) -> Iterator[BinnedRows]:
    """Bin all rows and keep them cached until the context exits."""
    # Long training runs checkpoint, so fail fast if the cluster has no shared directory.
    get_checkpoint_dir(rows.sparkSession)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    encoded_df = training_columns(rows, features).mapInArrow(
        partial(_encode, width=len(features) + 1),
        "hashes binary, values array<binary>, codes array<binary>",
    )
    with batches_by_rows(rows.sparkSession):
        encoded = encoded_df.rdd.map(_decode_block)
    with ExitStack() as stack:
        with cached(encoded):
            require_rows(encoded.getNumPartitions())
            edges, sizes = _compute_bin_edges_and_sizes(
                encoded, len(features), max_bins
            )
            row_count = int(sizes[0].sum())
            require_rows(row_count)
            num_shards = shard_count(row_count, parallelism, MAX_BINNED_ROWS)
            shards = _build_binned_shards(encoded, edges, sizes, num_shards)
            stack.enter_context(cached(shards, UNCOMPRESSED))
            (total_sales,) = sum_partials(
                shards.map(lambda block: (block[2].sum(dtype=np.float64),))
            )
        yield BinnedRows(shards, edges, total_sales / row_count)
