"""Deduplication of binned rows, storing each distinct row with its sample weight for each tree.

Most items have low sales, so many rows across series have identical bins and sales, especially in
larger chains. These duplicates reach the same leaves and keep the same residual, so training on
one weighted row per group produces exactly the same trees as training on the individual rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelfcast.models.binning import BLOCK_ROWS, BinnedRows, most_predictive_column
from shelfcast.models.shards import UNCOMPRESSED, cached, chunks

# All weights in a block use the bit width of the largest, so groups are bucketed by size.
_GROUP_SIZE_BOUNDS = (1, 2, 4, 16, np.inf)

# A column is run-length encoded if its runs are at least this long on average.
_MIN_MEAN_RUN_LENGTH = 8

# Maps row hashes and a tree's scrambler (hash multiplier) to the rows' sample weights in that tree.
WeightFn = Callable[[np.ndarray, np.uint32], np.ndarray]


class WeightedBlock(NamedTuple):
    """A block of deduplicated rows, with bit-packed ``weights`` keyed by each tree's scrambler."""

    weights: dict[int, bytes]
    bins: np.ndarray
    target: np.ndarray

    def weights_in(self, scrambler: np.uint32) -> np.ndarray:
        """Unpack each row's sample weight for the tree with the given ``scrambler``."""
        packed = np.frombuffer(self.weights[int(scrambler)], np.uint8)
        bit_planes = packed.reshape(-1, (len(self.target) + 7) // 8)
        weights = np.zeros(
            len(self.target), np.min_scalar_type(2 ** len(bit_planes) - 1)
        )
        for plane in bit_planes:
            weights += weights
            weights += np.unpackbits(plane, count=len(weights))
        return weights

    def __reduce__(self) -> tuple:
        # Transferring a cached block to its task is slower than aggregating it, so compress it.
        return _decode_weighted_block, (
            self.weights,
            [_run_length_encode(column) for column in self.bins.T],
            self.target,
        )


def _run_length_encode(column: np.ndarray) -> tuple[bytes, bytes]:
    """Return the run values and lengths, or the raw bins and no lengths if the runs are short."""
    changes = column[1:] != column[:-1]
    if (np.count_nonzero(changes) + 1) * _MIN_MEAN_RUN_LENGTH > len(column):
        return column.tobytes(), b""
    run_ends = np.append(np.flatnonzero(changes), len(column) - 1)
    lengths = np.diff(run_ends, prepend=-1).astype(np.min_scalar_type(len(column)))
    return column[run_ends].tobytes(), lengths.tobytes()


def _decode_weighted_block(
    weights: dict, runs: Sequence[tuple[bytes, bytes]], target: np.ndarray
) -> WeightedBlock:
    columns = np.empty((len(runs), len(target)), np.uint8)
    for column, (bins, lengths) in zip(columns, runs):
        bins = np.frombuffer(bins, np.uint8)
        lengths = np.frombuffer(lengths, np.min_scalar_type(len(target)))
        column[:] = bins.repeat(lengths) if len(lengths) else bins
    return WeightedBlock(weights, columns.T, target)


def _pack_bit_planes(weights: np.ndarray) -> bytes:
    bits_msb_first = reversed(range(int(weights.max()).bit_length()))
    return b"".join(
        np.packbits((weights & 2**bit) > 0).tobytes() for bit in bits_msb_first
    )


def _sort_into_groups(
    hashes: np.ndarray, columns: np.ndarray, sales: np.ndarray
) -> np.ndarray:
    """Sort the rows in place and return the boundaries of each group of identical rows.

    The most predictive column is the primary sort key, so all rows in a block take the same branch
    at most nodes. Low-cardinality columns come next to maximise run lengths. The sort order does
    not affect the fitted trees.
    """
    sample = slice(None, None, len(sales) // BLOCK_ROWS + 1)
    cardinalities = [
        np.count_nonzero(np.bincount(column[sample])) for column in columns
    ]
    cardinalities[most_predictive_column(columns[:, sample], sales[sample])] = 0
    sort_keys = [columns[index] for index in np.argsort(cardinalities)[::-1]]
    # uint8 keys sort fastest. At worst, duplicates whose sales don't fit span several groups.
    order = np.lexsort([sales.clip(0, 255).astype(np.uint8), *sort_keys])
    for values in (hashes, *columns, sales):
        values[:] = values.take(order)
    del order
    is_boundary = np.zeros(len(sales) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in (*columns, sales):
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _build_weighted_blocks(
    shard: Iterable[tuple], scramblers: Sequence, weigh: WeightFn
) -> Iterator[WeightedBlock]:
    blocks = [(hashes, bins.T, sales) for hashes, bins, sales in shard]
    if not blocks:
        return
    hashes, columns, sales = (np.concatenate(parts, axis=-1) for parts in zip(*blocks))
    blocks.clear()
    group_bounds = _sort_into_groups(hashes, columns, sales)
    group_sizes = np.diff(group_bounds)

    def build_block(group_ids: np.ndarray) -> WeightedBlock:
        first_rows = group_bounds[group_ids]
        sizes = group_sizes[group_ids]
        starts = sizes.cumsum() - sizes
        member_hashes = hashes.take(
            np.arange(sizes.sum()) + (first_rows - starts).repeat(sizes)
        )
        weights = {}
        for scrambler in scramblers:
            sample_weights = weigh(member_hashes, scrambler)
            if len(member_hashes) > len(group_ids):
                sample_weights = np.add.reduceat(
                    sample_weights, starts, dtype=np.uint32
                )
            weights[int(scrambler)] = _pack_bit_planes(sample_weights)
        return WeightedBlock(
            weights, columns.take(first_rows, axis=1).T, sales.take(first_rows)
        )

    for lower, upper in pairwise(_GROUP_SIZE_BOUNDS):
        group_ids = np.flatnonzero((group_sizes >= lower) & (group_sizes < upper))
        yield from (
            build_block(group_ids[chunk])
            for chunk in chunks(len(group_ids), BLOCK_ROWS)
        )


def with_target(block: tuple, target: np.ndarray, scramblers: Sequence) -> tuple:
    """Return a plain or weighted block with a new target, keeping weights for ``scramblers``."""
    if isinstance(block, WeightedBlock):
        return WeightedBlock(
            {key: block.weights[key] for key in map(int, scramblers)},
            block.bins,
            target,
        )
    return *block[:2], target


@contextmanager
def tallied_rows(
    rows: BinnedRows, scramblers: Sequence, weigh: WeightFn
) -> Iterator[BinnedRows]:
    """Yield deduplicated rows with weights for ``scramblers``, cached until the context exits.

    Each task sorts one shard, whose size is bounded regardless of the row or duplicate count.
    """
    deduplicate = partial(_build_weighted_blocks, scramblers=scramblers, weigh=weigh)
    with cached(rows.shards.mapPartitions(deduplicate), UNCOMPRESSED) as shards:
        yield replace(rows, shards=shards)
