"""Aggregate histograms by key across shards."""

import math
from collections.abc import Callable, Iterable, Mapping

import numpy as np
from pyspark import RDD

from shelfcast.models.shards import FAN_IN

# Partial histograms totalling at most this many cells are summed on the driver, without a shuffle.
MAX_DIRECT_CELLS = 8_000_000

# One byte per value, plus an overflow array of the full values wherever that byte is the sentinel.
PackedArray = tuple[np.ndarray, np.ndarray]
_OVERFLOW_SENTINEL = 255

# Non-zero cells only: delta-encoded indices, real parts and, if complex, imaginary parts.
SparseHistogram = list[PackedArray]


def _pack_array(values: np.ndarray) -> PackedArray:
    packed = values.clip(0, _OVERFLOW_SENTINEL).astype(np.uint8)
    packed[packed != values] = _OVERFLOW_SENTINEL
    return packed, values[packed == _OVERFLOW_SENTINEL]


def _unpack_array(packed: np.ndarray, overflow: np.ndarray) -> np.ndarray:
    values = packed.astype(overflow.dtype)
    values[packed == _OVERFLOW_SENTINEL] = overflow
    return values


def sparse(histogram: np.ndarray) -> SparseHistogram:
    """Encode a histogram in a lossless sparse format for transfer.

    Most index deltas, counts and sales totals fit in one byte.
    """
    indices = np.flatnonzero(histogram != 0)
    values = histogram[indices]
    components = (values.real, values.imag) if np.iscomplexobj(values) else (values,)
    return [_pack_array(array) for array in (np.diff(indices, prepend=0), *components)]


def _merge_histograms(partials: Iterable[SparseHistogram], size: int) -> np.ndarray:
    partials = list(partials)
    sums = np.zeros((size, len(partials[0]) - 1))
    for deltas, *components in partials:
        indices = _unpack_array(*deltas).cumsum()
        for column, values in zip(sums.T, components):
            np.add.at(column, indices, _unpack_array(*values))
    return sums.view(complex if sums.shape[1] == 2 else float).ravel()


def to_dense(histogram: SparseHistogram, size: int) -> np.ndarray:
    """Decode the output of :func:`sparse` into a dense histogram of ``size`` cells."""
    return _merge_histograms([histogram], size)


def reduce_histograms(
    shards: RDD,
    histogram_fn: Callable[[tuple], Iterable[tuple[int, np.ndarray]]],
    sizes: Mapping[int, int],
    finalise_fn: Callable[..., object],
    fan_in: int = FAN_IN,
    arguments: Mapping[int, tuple] | None = None,
) -> dict:
    """Sum per-shard histograms by key and apply ``finalise_fn`` to each total.

    ``histogram_fn`` yields a shard's ``(key, histogram)`` pairs, and ``sizes`` maps each key to its
    number of cells. Only non-zero cells are transferred, and a task merges at most ``fan_in``
    partial histograms per key. Large totals are finalised on the executors, so only the small
    results are collected to the driver. If ``arguments`` is given, ``finalise_fn`` is called as
    ``finalise_fn(total, *arguments[key])``.
    """

    def finalise(key: int, total: np.ndarray) -> tuple:
        return key, finalise_fn(total, *(arguments[key] if arguments else ()))

    def compute_partials(
        partition_id: int, partition: Iterable[tuple]
    ) -> Iterable[tuple]:
        for shard in partition:
            for key, histogram in histogram_fn(shard):
                yield (key, partition_id), sparse(histogram)

    def merge_partials(partials: RDD, num_groups: int) -> RDD:
        rekeyed = partials.map(
            lambda pair: ((pair[0][0], pair[0][1] % num_groups), pair[1])
        )
        num_partitions = min(len(sizes) * num_groups, shards.getNumPartitions())
        grouped = rekeyed.groupByKey(
            num_partitions, lambda key: key[0] * num_groups + key[1]
        )
        return grouped.map(
            lambda pair: (pair[0], _merge_histograms(pair[1], sizes[pair[0][0]]))
        )

    partials = shards.mapPartitionsWithIndex(compute_partials)
    partials_per_key = shards.getNumPartitions()
    while partials_per_key > fan_in:
        partials_per_key = math.ceil(partials_per_key / fan_in)
        partials = merge_partials(partials, partials_per_key).mapValues(sparse)

    if partials_per_key * sum(sizes.values()) > MAX_DIRECT_CELLS:
        return dict(
            merge_partials(partials, 1)
            .map(lambda pair: finalise(pair[0][0], pair[1]))
            .collect()
        )
    collected = {key: [] for key in sizes}
    for (key, _), partial in partials.collect():
        collected[key].append(partial)
    return dict(
        finalise(key, _merge_histograms(collected[key], size))
        for key, size in sizes.items()
    )
