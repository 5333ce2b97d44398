"""Histogram-based regression trees, grown one level per Spark job, many trees at a time.

In each job, every shard sums the target and the row weights per tree, node, feature and bin.
Spark merges these histograms, and each node's best split is chosen from the totals, so splits
are based on all rows. The size of a shard's output is bounded by the trees, not by its row count.
While the targets are unchanged, only the lower-weight child of each split is aggregated. Its
sibling's histogram is derived by subtraction from the parent's.

A tree uses a binary heap layout: node 1 is the root, and node ``i`` has the children ``2i`` and
``2i + 1``. A node without a useful split sends every row to the left. A histogram cell is one
complex number, with the target sum as its real part and the weight as its imaginary part, so that
a single scatter-add updates both.
"""

import math
from abc import abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import ClassVar

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from shelfcast.models.base import Forecaster, PredictFn, SalesRegressor
from shelfcast.models.binning import MAX_BINS, BinnedRows, binned_rows
from shelfcast.models.histograms import (
    SparseHistogram,
    to_dense,
    reduce_histograms,
    sparse,
)
from shelfcast.models.tallies import WeightedBlock, with_target

# A row's sample weight in a tree comes from a fixed-size lookup table, indexed by a uniform draw.
_DRAW_BITS = 12
DRAWS = 2**_DRAW_BITS

_NO_SPLIT = MAX_BINS - 1

# Absolute and relative tolerances: a split's gain must exceed floating-point rounding error.
_MIN_GAIN = 1e-6
_ROUNDING = 1e-12

# Maximum histogram cells to cache across all trees. Above it, the next level is fully aggregated.
REMEMBERED_CELLS = 24_000_000

# Features are bundled as long as their joint histogram fits in the CPU cache.
_BUNDLE_CELLS = 2**18

# Above this fraction of selected rows, filtering a block costs more than zeroing the other rows.
_MOST_ROWS = 0.75

# Evaluating every split in a level on all rows is faster than a per-row node lookup, as long as
# there are few nodes and many rows.
_UPPER_LEVELS = 6
_ROWS_PER_UPPER_NODE = 1024


def _descend_levels(
    columns: np.ndarray, feature: np.ndarray, cut: np.ndarray, node: int, levels: int
) -> np.ndarray:
    """Return the node that each row reaches after descending ``levels`` levels from ``node``."""
    row_nodes = (columns[feature[node]] > cut[node]).view(np.uint8)
    if levels == 1:
        row_nodes += 2 * node
        return row_nodes
    if (right_count := np.count_nonzero(row_nodes)) in (0, len(row_nodes)):
        return _descend_levels(
            columns, feature, cut, 2 * node + bool(right_count), levels - 1
        )
    # At a given depth, every node index in the right subtree is greater than any in the left.
    row_nodes *= _descend_levels(columns, feature, cut, 2 * node + 1, levels - 1)
    left_nodes = _descend_levels(columns, feature, cut, 2 * node, levels - 1)
    return np.maximum(row_nodes, left_nodes, out=row_nodes)


def leaf_of(matrix: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Return each row's zero-based leaf index. Rows go right if the feature exceeds the cut.

    This is fastest with a column-major matrix.
    """
    columns = np.ascontiguousarray(matrix.T)
    depth = len(feature).bit_length() - 1
    upper_levels = min(
        depth, _UPPER_LEVELS, (len(matrix) // _ROWS_PER_UPPER_NODE).bit_length()
    )
    node = (
        _descend_levels(columns, feature, cut, 1, upper_levels)
        if upper_levels
        else np.ones(len(matrix), np.uint8)
    )
    if upper_levels < depth:
        node = node.astype(np.min_scalar_type(2 * len(feature) - 1), copy=False)
        values = columns.ravel()
        row_indices = np.arange(len(matrix))
        column_starts = feature.astype(np.intp) * len(matrix)
        # Every index is in range; "wrap" is only used to skip NumPy's bounds checks.
        for _ in range(upper_levels, depth):
            index = node.astype(np.intp)
            position = column_starts.take(index, mode="wrap")
            position += row_indices
            goes_right = values.take(position, mode="wrap") > cut.take(
                index, mode="wrap"
            )
            node += node
            node += goes_right.view(np.uint8)
    node -= len(feature)
    return node


def compute_residuals(
    target: np.ndarray, bins: np.ndarray, fitted_trees: Iterable[tuple]
) -> np.ndarray:
    """Subtract the output of each ``(feature, cut, leaf values)`` tree from the target in turn."""
    for feature, cut, leaves in fitted_trees:
        target = target - leaves.take(leaf_of(bins, feature, cut), mode="wrap")
    return target


class Tree:
    """A tree being trained, with its own row and feature samples."""

    def __init__(
        self, rng: np.random.Generator, feature_count: int, feature_fraction: float = 1
    ):
        # Draws are row hashes times this odd multiplier, so weights don't depend on partitioning.
        self.scrambler = rng.integers(2**32, dtype=np.uint32) | np.uint32(1)
        sample_size = max(int(feature_count * feature_fraction), 1)
        self.eligible = rng.permutation(feature_count)[:sample_size]
        self.feature = np.zeros(1, np.uint16)
        self.cut = np.full(1, _NO_SPLIT, np.uint8)
        self.gain = np.zeros(1)
        self.leaf_totals = np.zeros(1, complex)
        self.parent_histogram: SparseHistogram | None = None

    @property
    def depth(self) -> int:
        """The number of levels grown so far."""
        return len(self.feature).bit_length() - 1

    def add_level(
        self,
        feature: np.ndarray,
        cut: np.ndarray,
        gain: np.ndarray,
        leaf_totals: np.ndarray,
    ) -> None:
        """Split the current leaves."""
        self.feature = np.append(self.feature, feature.astype(np.uint16))
        self.cut = np.append(self.cut, cut.astype(np.uint8))
        self.gain = np.append(self.gain, gain)
        self.leaf_totals = leaf_totals

    def leaves_to_count(self) -> np.ndarray:
        """Return a mask of the leaves whose rows must be aggregated for the next level."""
        if self.parent_histogram is None:
            return np.ones(len(self.leaf_totals), bool)
        left, right = self.leaf_totals.imag.reshape(-1, 2).T
        return np.column_stack([left < right, left >= right]).ravel()

    def leaf_means(self, penalty: float = 0.0) -> np.ndarray:
        """Return each leaf's mean target, shrunk towards 0 by adding ``penalty`` to its weight."""
        return self.leaf_totals.real / np.maximum(self.leaf_totals.imag + penalty, 1)


def _candidate_splits(histogram: np.ndarray, offsets: np.ndarray) -> tuple:
    """Return the cell index, left totals and node totals for a split after each non-empty cell."""
    cells = np.flatnonzero(histogram.imag > 0)
    prefix_sums = np.concatenate([[0], histogram[cells].cumsum()])
    # The cells of one node and feature form a contiguous segment that sums to the node's totals.
    segment_starts = np.add.outer(
        np.arange(0, len(histogram), offsets[-1]), offsets[:-1]
    ).ravel()
    bounds = np.append(np.searchsorted(cells, segment_starts), len(cells))
    start_sums = np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    end_sums = np.repeat(prefix_sums[bounds[1:]], np.diff(bounds))
    return cells, prefix_sums[1:] - start_sums, end_sums - start_sums


def _find_best_splits(
    histogram: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple:
    """Return the feature, bin, gain and child totals of each node's best squared-error split."""

    def compute_score(totals: np.ndarray) -> np.ndarray:
        return totals.real**2 / np.maximum(totals.imag + penalty, 1)

    cells, left_totals, node_totals = _candidate_splits(histogram, offsets)
    parent_score = compute_score(node_totals)
    gain = (
        compute_score(left_totals)
        + compute_score(node_totals - left_totals)
        - parent_score
    )
    gains = np.zeros((len(histogram) // offsets[-1], offsets[-1]))
    gains.put(cells, np.where(gain > _MIN_GAIN + _ROUNDING * parent_score, gain, 0))

    best_cell = gains.argmax(axis=1)
    best_gain = gains.max(axis=1)
    split_nodes = np.flatnonzero(best_gain)
    child_totals = np.zeros((len(gains), 2), complex)
    child_totals[cells // offsets[-1], 0] = node_totals
    chosen = np.searchsorted(cells, split_nodes * offsets[-1] + best_cell[split_nodes])
    child_totals[split_nodes] = np.column_stack(
        [left_totals[chosen], node_totals[chosen] - left_totals[chosen]]
    )
    feature = np.searchsorted(offsets, best_cell, side="right") - 1
    cut = np.where(best_gain > 0, best_cell - offsets[feature], _NO_SPLIT)
    return feature, cut, best_gain, child_totals.ravel()


def compute_row_draws(hashes: np.ndarray, scrambler: np.uint32) -> np.ndarray:
    """Return each row's pseudorandom draw for the tree with the given ``scrambler``."""
    draws = hashes * scrambler
    draws >>= 32 - _DRAW_BITS
    return draws


def _is_counted(leaf_ids: np.ndarray, leaf_mask: np.ndarray) -> np.ndarray:
    """Return ``leaf_mask[leaf_ids]``, using a faster bitmask shift when there are few leaves."""
    if len(leaf_mask) > 32:
        return leaf_mask.take(leaf_ids, mode="wrap")
    bitmask = np.packbits(leaf_mask, bitorder="little")
    return (
        (bitmask.view(f"<u{len(bitmask)}")[0] >> leaf_ids).astype(np.uint8, copy=False)
        & 1
    ).view(bool)


def _iter_histogram_inputs(
    blocks: Iterable[Sequence[np.ndarray]],
    row_weights: np.ndarray,
    scrambler: np.uint32,
    feature: np.ndarray,
    cut: np.ndarray,
    leaf_mask: np.ndarray,
    fitted_trees: Sequence[tuple] = (),
) -> Iterator[tuple]:
    """Yield ``(bins, row indices, leaf ids, stats)`` per block for sampled rows in ``leaf_mask``.

    Row indices of ``None`` mean every row of the yielded bins. If most rows are selected and none
    is weighted, the whole block is yielded, with zero stats for the unselected rows.
    Residuals against ``fitted_trees`` are computed only for the yielded rows.
    """
    first_draw, last_draw = np.flatnonzero(row_weights)[[0, -1]].tolist()
    has_weighted_draws = (row_weights[first_draw : last_draw + 1] != 1).any()
    weight_by_draw = row_weights.astype(float)
    for block in blocks:
        _, bins, target = block
        leaf_ids = leaf_of(bins, feature, cut)
        if is_deduplicated := isinstance(block, WeightedBlock):
            draws = block.weights_in(scrambler)
            row_mask = draws > 0
            needs_weights = draws.max() > 1
        else:
            draws = compute_row_draws(block[0], scrambler)
            row_mask = (draws >= first_draw) & (draws <= last_draw)
            needs_weights = has_weighted_draws
        if not leaf_mask.all():
            row_mask &= _is_counted(leaf_ids, leaf_mask)
        if not needs_weights and np.count_nonzero(row_mask) > _MOST_ROWS * len(
            row_mask
        ):
            stats = (compute_residuals(target, bins, fitted_trees) * row_mask).astype(
                complex
            )
            stats.imag = row_mask
            yield bins, None, leaf_ids, stats
            continue
        row_indices = np.flatnonzero(row_mask)
        target = target.take(row_indices, mode="wrap")
        if fitted_trees:
            bins = bins.T.take(row_indices, axis=1, mode="wrap").T
        stats = compute_residuals(target, bins, fitted_trees).astype(complex)
        if needs_weights:
            draws = draws.take(row_indices, mode="wrap")
            stats.imag = (
                draws if is_deduplicated else weight_by_draw.take(draws, mode="wrap")
            )
            stats.real *= stats.imag
        else:
            stats.imag = 1
        yield bins, None if fitted_trees else row_indices, leaf_ids.take(
            row_indices, mode="wrap"
        ), stats


def _bundle_features(
    eligible_features: np.ndarray, bin_counts: Sequence[int], max_cells: int
) -> list[list[int]]:
    """Group features into bundles with at most ``max_cells`` bin combinations each."""
    bundles = []
    for column in sorted(eligible_features.tolist(), key=bin_counts.__getitem__):
        if (
            bundles
            and math.prod(bin_counts[index] for index in (*bundles[-1], column))
            <= max_cells
        ):
            bundles[-1].append(column)
        else:
            bundles.append([column])
    return bundles


def _build_histogram(
    blocks: Iterable[tuple],
    leaf_mask: np.ndarray,
    offsets: np.ndarray,
    eligible_features: np.ndarray,
) -> np.ndarray:
    """Aggregate the output of :func:`_iter_histogram_inputs` by selected leaf, feature and bin.

    A single scatter-add updates the joint histogram of a whole feature bundle. Each feature's
    histogram is then obtained by summing over the other features in its bundle.
    """
    num_nodes = int(leaf_mask.sum())
    bin_counts = np.diff(offsets).tolist()
    bundles = _bundle_features(
        eligible_features,
        bin_counts,
        max(min(_BUNDLE_CELLS // num_nodes, 2**16), MAX_BINS),
    )
    joint_histograms = [
        np.zeros([num_nodes, *(bin_counts[index] for index in bundle)], complex)
        for bundle in bundles
    ]
    for bins, row_indices, leaf_ids, stats in blocks:
        # The mask selects either all leaves or one of each sibling pair.
        node_ids = leaf_ids if num_nodes == len(leaf_mask) else leaf_ids >> 1
        for bundle, totals in zip(bundles, joint_histograms):
            cells = node_ids.astype(np.min_scalar_type(totals.size))
            for column in bundle:
                values = bins[:, column]
                cells *= bin_counts[column]
                cells += (
                    values
                    if row_indices is None
                    else values.take(row_indices, mode="wrap")
                )
            np.add.at(totals.ravel(), cells.astype(np.intp), stats)
    histogram = np.zeros((num_nodes, offsets[-1]), complex)
    for bundle, totals in zip(bundles, joint_histograms):
        for axis, column in enumerate(bundle, 1):
            other_axes = tuple(
                other for other in range(1, totals.ndim) if other != axis
            )
            histogram[:, offsets[column] : offsets[column + 1]] = totals.sum(
                axis=other_axes
            )
    return histogram.ravel()


def grow_level(
    shards: RDD,
    edges: Sequence[np.ndarray],
    trees: Sequence[Tree],
    row_weights: np.ndarray,
    penalty: float = 0.0,
    cache_histograms: bool = False,
    fitted_trees: Sequence[tuple] = (),
) -> None:
    """Grow all ``trees`` by one level in a single pass over ``(hashes, bins, target)`` blocks.

    ``row_weights`` maps each of the ``DRAWS`` draws to a sample weight. Set ``cache_histograms``
    if another level will be grown on the same targets, so that histogram subtraction can save at
    least half of its aggregation. Splits are fitted to the residuals of ``fitted_trees``; see
    :func:`compute_residuals`. A block may also be a ``WeightedBlock``, which has its own weights.
    """
    offsets = np.cumsum([0, *(len(cuts) + 1 for cuts in edges)])
    cells_per_node = int(offsets[-1])
    finalize_args = dict(
        enumerate((tree.leaves_to_count(), tree.parent_histogram) for tree in trees)
    )
    sizes = {
        tree_id: int(leaf_mask.sum()) * cells_per_node
        for tree_id, (leaf_mask, _) in finalize_args.items()
    }
    tree_specs = [
        (tree.scrambler, tree.eligible, tree.feature, tree.cut, leaf_mask)
        for tree, (leaf_mask, _) in zip(trees, finalize_args.values())
    ]
    cache_histograms &= (
        sum(len(tree.feature) for tree in trees) * cells_per_node <= REMEMBERED_CELLS
    )

    def build_shard_histograms(
        shard: Iterator[tuple],
    ) -> Iterator[tuple[int, np.ndarray]]:
        blocks, trees_to_subtract = shard, fitted_trees
        if len(tree_specs) > 1:
            scramblers = [scrambler for scrambler, *_ in tree_specs]
            blocks = [
                with_target(
                    block,
                    compute_residuals(block[2], block[1], fitted_trees),
                    scramblers,
                )
                for block in shard
            ]
            trees_to_subtract = ()
        for tree_id, (
            scrambler,
            eligible_features,
            feature,
            cut,
            leaf_mask,
        ) in enumerate(tree_specs):
            inputs = _iter_histogram_inputs(
                blocks,
                row_weights,
                scrambler,
                feature,
                cut,
                leaf_mask,
                trees_to_subtract,
            )
            yield tree_id, _build_histogram(
                inputs, leaf_mask, offsets, eligible_features
            )

    def finalize_level(
        histogram: np.ndarray,
        leaf_mask: np.ndarray,
        parent_histogram: SparseHistogram | None,
    ) -> tuple:
        if parent_histogram is not None:
            node_histograms = np.empty((len(leaf_mask), cells_per_node), complex)
            node_histograms[leaf_mask] = histogram.reshape(-1, cells_per_node)
            node_histograms[~leaf_mask] = (
                to_dense(parent_histogram, len(histogram)) - histogram
            ).reshape(-1, cells_per_node)
            histogram = node_histograms.ravel()
        return _find_best_splits(histogram, offsets, penalty), (
            sparse(histogram) if cache_histograms else None
        )

    shard_iterators = shards.mapPartitions(lambda blocks: [blocks])
    levels = reduce_histograms(
        shard_iterators,
        build_shard_histograms,
        sizes,
        finalize_level,
        arguments=finalize_args,
    )
    for tree_id, tree in enumerate(trees):
        splits, tree.parent_histogram = levels[tree_id]
        tree.add_level(*splits)


def _tree_outputs(arrays: dict, matrix: np.ndarray) -> Iterator[np.ndarray]:
    matrix = np.asfortranarray(matrix)
    for feature, threshold, leaves in zip(
        arrays["feature"], arrays["threshold"], arrays["leaves"]
    ):
        yield leaves.take(leaf_of(matrix, feature, threshold))


def staged_predictions(arrays: dict, matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the ensemble's predictions after each successive tree."""
    for cumulative_output in accumulate(_tree_outputs(arrays, matrix)):
        yield arrays["base"] + cumulative_output / arrays["divisor"]


class TreeEnsemble(Forecaster):
    """A fitted ensemble that predicts ``base + sum(tree outputs) / divisor``."""

    @classmethod
    def of(
        cls,
        settings: dict,
        edges: Sequence[np.ndarray],
        trees: Sequence[Tree],
        leaves: Iterable[np.ndarray],
        base: float = 0.0,
        divisor: float = 1.0,
    ) -> "TreeEnsemble":
        """Build an ensemble from fitted trees, converting bin indices to feature thresholds."""
        thresholds = np.full((len(edges), MAX_BINS), np.inf, np.float32)
        for row, cuts in zip(thresholds, edges):
            row[: len(cuts)] = cuts
        arrays = {
            "feature": np.stack([tree.feature for tree in trees]),
            "threshold": np.stack(
                [thresholds[tree.feature, tree.cut] for tree in trees]
            ),
            "leaves": np.stack(list(leaves)),
            "gain": sum(
                np.bincount(tree.feature, tree.gain, len(edges)) for tree in trees
            ),
            "base": np.array([base], float),
            "divisor": np.array([divisor], float),
        }
        return cls(settings, arrays)

    @property
    def tree_count(self) -> int:
        """The number of trees."""
        return len(self.arrays["leaves"])

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total gain, or all zeros if there are no splits."""
        gain = self.arrays["gain"]
        return dict(
            zip(self.features, (gain / (gain.sum() or 1.0)).tolist(), strict=True)
        )

    def _raw_predictor(self) -> PredictFn:
        arrays = self.arrays
        return (
            lambda rows: arrays["base"]
            + sum(_tree_outputs(arrays, rows)) / arrays["divisor"]
        )


@dataclass(eq=False, kw_only=True)
class TreeRegressor(SalesRegressor):
    """Base estimator for tree ensembles. The fitted model doesn't depend on the partitioning."""

    # Trees are stored as complete binary trees, so each level doubles the histogram size.
    limits: ClassVar = {"max_depth": (0, 14), "max_bins": (1, MAX_BINS)}

    max_depth: int
    max_bins: int = MAX_BINS

    @abstractmethod
    def fit_binned(self, rows: BinnedRows) -> TreeEnsemble:
        """Fit on pre-binned rows, which can be reused across fits."""

    def _fit(self, dataset: DataFrame) -> TreeEnsemble:
        with binned_rows(dataset, self.features, self.max_bins) as rows:
            return self.fit_binned(rows)
