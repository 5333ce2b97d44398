"""Test the distributed tree learners against brute-force results and on held-out days."""

import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfcast.models import base, binning, histograms, shards, tallies, trees
from shelfcast.models.binning import binned_rows
from tests import support
from tests.support import day, frame, get_physical_plan

FEATURES = ("a", "b", "c")


@pytest.fixture
def examples(spark, monkeypatch):
    """Return 600 rows, enough for several shards, as (DataFrame, feature matrix, sales)."""
    monkeypatch.setattr(shards, "MIN_SHARD_ROWS", 100)
    rng = np.random.default_rng(3)
    matrix = rng.integers(-8, 9, (600, 3)) / 2
    sales = (
        matrix[:, 0] ** 2 + 9 * (matrix[:, 1] > 1) + rng.integers(0, 40, 600)
    ).astype(int)
    rows = [
        ("S", f"I{n}", day(1), *row, int(y))
        for n, (row, y) in enumerate(zip(matrix.tolist(), sales))
    ]
    ddl = "store_id string, item_id string, date date, a double, b double, c double, sales int"
    return frame(spark, ddl, rows), matrix.astype(np.float32), sales


def brute_force_tree_predictions(matrix, target, depth, l2_penalty):
    """Return per-row predictions from a reference tree built by exhaustive split search."""

    def leaf_score(mask):
        return target[mask].sum() ** 2 / (mask.sum() + l2_penalty)

    all_rows = np.ones(len(target), bool)
    splits = [
        column <= value for column in matrix.T for value in np.unique(column)[:-1]
    ]
    left = max(
        [all_rows, *splits], key=lambda mask: leaf_score(mask) + leaf_score(~mask)
    )
    predictions = np.full(len(target), target.sum() / (len(target) + l2_penalty))
    if depth and not left.all():
        for mask in (left, ~left):
            predictions[mask] = brute_force_tree_predictions(
                matrix[mask], target[mask], depth - 1, l2_penalty
            )
    return predictions


def test_sparse_histogram_encoding_is_compact_and_lossless(spark):
    rng = np.random.default_rng(0)
    weights = rng.poisson(3, 50_000) * (rng.random(50_000) < 0.3)
    histogram = rng.poisson(4 * weights) + 1j * weights
    histogram[:2000] = [*[0] * 1996, 255 + 255j, -1 + 254j, 0.25 + 1j, 2**40 + 70_000j]
    encoded_bytes = sum(
        array.nbytes for part in histograms.sparse(histogram) for array in part
    )
    assert encoded_bytes < 4 * np.count_nonzero(histogram)
    rdd = spark.sparkContext.parallelize(range(2), 2)
    sums = histograms.reduce_histograms(
        rdd, lambda _: [(0, histogram)], {0: 50_000}, np.copy
    )
    np.testing.assert_array_equal(sums[0], 2 * histogram)


def test_reduce_histograms_tree_reduces_many_shards(spark):
    def build_histograms(shard_id):
        return [(key, np.bincount([shard_id % 3], [key + 1])) for key in range(2)]

    rdd = spark.sparkContext.parallelize(range(11), 11)
    sums = histograms.reduce_histograms(
        rdd, build_histograms, {0: 4, 1: 3}, list, fan_in=2
    )
    assert sums == {0: [4, 4, 3, 0], 1: [8, 8, 6]}


@pytest.mark.parametrize(
    ("rows", "slots", "expected"),
    [(1, 8, 1), (12_000, 8, 3), (10**6, 8, 8), (10**12, 4000, 400_000)],
)
def test_shard_count_respects_shard_size_limits(rows, slots, expected):
    assert shards.shard_count(rows, slots) == expected


def test_binning_uses_quantiles_or_one_bin_per_value_for_low_cardinality(examples):
    df = examples[0].withColumns({"a": F.xxhash64("item_id") / 1e15, "c": F.lit(-0.0)})
    with binned_rows(df, FEATURES, max_bins=20) as binned:
        bins = np.concatenate([shard[1] for shard in binned.shards.collect()])
    assert np.abs(np.bincount(bins[:, 0]) - 30).max() <= 2
    assert binned.edges[1].tolist() == (np.arange(-8, 8) / 2 + 0.25).tolist()
    assert len(binned.edges[2]) == 0


@pytest.mark.parametrize(
    ("row_count", "upper_levels"), [(0, 0), (900, 0), (5000, 3), (40_000, 6)]
)
@pytest.mark.parametrize("depth", [0, 1, 6, 9])
def test_traversal_skips_upper_level_lookups_for_large_inputs(
    row_count, upper_levels, depth
):
    lookups = []

    class ThresholdSpy(np.ndarray):
        def take(self, nodes, **kwargs):
            lookups.append(len(nodes))
            return np.asarray(self).take(nodes, **kwargs)

    rng = np.random.default_rng(depth)
    matrix = rng.integers(0, 256, (row_count, 4), np.uint8)
    features = rng.integers(0, 4, 2**depth)
    thresholds = rng.integers(0, 256, 2**depth, np.uint8)
    node = np.ones(row_count, int)
    for _ in range(depth):
        node = 2 * node + (
            matrix[np.arange(row_count), features[node]] > thresholds[node]
        )
    np.testing.assert_array_equal(
        trees.leaf_of(matrix, features, thresholds.view(ThresholdSpy)), node - 2**depth
    )
    assert len(lookups) == max(depth - upper_levels, 0)


def test_shards_are_sorted_by_hash_without_spark_sort(examples, monkeypatch):
    df, plans = examples[0], []
    original_rdd_property = type(df).rdd

    def rdd_spy(packed_df):
        plans.append(get_physical_plan(packed_df))
        return original_rdd_property.__get__(packed_df)

    hashed_df = df.select(
        F.xxhash64("store_id", "item_id", "date").alias("h"), *FEATURES, "sales"
    )
    expected = (
        hashed_df.repartition(3, "h").sortWithinPartitions("h").rdd.glom().collect()
    )
    monkeypatch.setattr(type(df), "rdd", property(rdd_spy))
    actual = shards.build_training_shards(
        df.repartition(2, "a"), FEATURES, lambda _: 3
    ).collect()
    for (hashes, matrix, sales), expected_rows in zip(actual, expected, strict=True):
        assert hashes.tolist() == [row.h % 2**32 for row in expected_rows]
        assert np.column_stack([matrix, sales]).tolist() == [
            list(row[1:]) for row in expected_rows
        ]
    (plan,) = plans
    assert "Sort " not in plan and "Exchange" in plan.split("MapInArrow")[0]


@pytest.mark.parametrize("counted", [[True], [False, True, True, False], [True] * 512])
def test_bundled_features_produce_per_feature_histograms(counted):
    rng = np.random.default_rng(0)
    counted = np.array(counted)
    bins_per_feature = [256, 12, 1, 7, 2, 59, 30]
    eligible = np.array([5, 0, 3, 1, 4, 2])
    offsets = np.cumsum([0, *bins_per_feature])
    assert trees._bundle_features(eligible, bins_per_feature, 256) == [
        [2, 4, 3, 1],
        [5],
        [0],
    ]

    bins = np.asfortranarray(
        rng.integers(0, bins_per_feature, (5000, 7)).astype(np.uint8)
    )
    leaf = rng.integers(0, len(counted), 5000, np.uint16)
    rows = np.flatnonzero(counted[leaf])
    row_stats = rng.integers(-9, 9, len(rows)) + 1j
    expected = np.zeros((len(counted), offsets[-1]), complex)
    for column in eligible:
        np.add.at(
            expected, (leaf[rows], offsets[column] + bins[rows, column]), 2 * row_stats
        )
    actual = trees._build_histogram(
        [(bins, rows, leaf[rows], row_stats)] * 2, counted, offsets, eligible
    )
    np.testing.assert_array_equal(actual, expected[counted].ravel())


def test_binning_preserves_rows_in_bounded_blocks_and_balanced_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "MIN_SHARD_ROWS", 100_000)
    ids_df = spark.range(0, 280_000, 1, 1).union(spark.range(280_000, 320_000, 1, 4))
    key_exprs = "'S' AS store_id", "string(id) AS item_id", "DATE '2020-01-01' AS date"
    value_exprs = "id % 256 AS a", "id / 7 AS b", "-(id % 3) AS c", "id AS sales"
    df = ids_df.filter("id < 300000").selectExpr(*key_exprs, *value_exprs)
    with binned_rows(df, FEATURES, 256) as binned:
        blocks_by_shard = binned.shards.glom().collect()
    block_sizes = [[len(sales) for _, _, sales in blocks] for blocks in blocks_by_shard]
    assert max(map(max, block_sizes)) <= binning.BLOCK_ROWS < 100_000
    assert list(map(sum, block_sizes)) == pytest.approx([100_000] * 3, rel=0.02)

    _, bins, sales = map(
        np.concatenate, zip(*(block for blocks in blocks_by_shard for block in blocks))
    )
    np.testing.assert_array_equal(np.sort(sales), np.arange(300_000))
    for column, edges, values in zip(
        bins.T, binned.edges, (sales % 256, sales / 7, -(sales % 3))
    ):
        np.testing.assert_array_equal(column, np.searchsorted(edges, values))
    assert binned.mean_sales == 149_999.5


@pytest.mark.parametrize(("batch_rows", "by_rows_alone"), [(10_000, True), (0, False)])
def test_training_batches_ignore_byte_limit_when_row_limit_is_set(
    spark, examples, monkeypatch, batch_rows, by_rows_alone
):
    original_encode = binning._encode
    batch_count = spark.sparkContext.accumulator(0)

    def encode_spy(batches, **kwargs):
        batches = list(batches)
        batch_count.add(len(batches))
        return original_encode(batches, **kwargs)

    monkeypatch.setattr(binning, "_encode", encode_spy)
    with support.settings(
        spark, {base.MAX_BATCH_BYTES_KEY: "1k", base.MAX_BATCH_ROWS_KEY: batch_rows}
    ):
        with binned_rows(examples[0].coalesce(1), FEATURES, 256):
            assert (batch_count.value == 1) == by_rows_alone
            assert spark.conf.get(base.MAX_BATCH_BYTES_KEY) == "1k"


@pytest.fixture
def block():
    """Return a 5,000-row (hashes, bins, target) block with three features of 16 bins each."""
    rng = np.random.default_rng(5)
    bins = np.asfortranarray(rng.integers(0, 16, (5000, 3), np.uint8))
    target = rng.integers(-9, 9, 5000).astype(np.float32)
    return rng.integers(2**32, size=5000, dtype=np.uint32), bins, target


@pytest.mark.parametrize(("row_share", "picked_out"), [(0.5, True), (0.8, False)])
def test_histogram_inputs_skip_row_filtering_at_high_sampling_rates(
    block, row_share, picked_out
):
    hashes, bins, target = block
    weights = (np.arange(trees.DRAWS) < row_share * trees.DRAWS).astype(np.uint8)
    tree = trees.Tree(np.random.default_rng(0), 3)
    leaf_mask = tree.leaves_to_count()
    (inputs,) = trees._iter_histogram_inputs(
        [block], weights, np.uint32(1), tree.feature, tree.cut, leaf_mask
    )
    assert (len(inputs[-1]) < len(target)) == picked_out

    sampled = weights[hashes // (2**32 // trees.DRAWS)] > 0
    expected = np.zeros((3, 16), complex)
    for totals, column in zip(expected, bins.T):
        np.add.at(totals, column[sampled], target[sampled] + 1j)
    actual = trees._build_histogram(
        [inputs], leaf_mask, np.arange(4) * 16, tree.eligible
    )
    np.testing.assert_array_equal(actual, expected.ravel())


def test_rebatching_produces_full_blocks_under_one_mebibyte():
    chunk = (
        np.ones(33_000, np.uint32),
        np.ones((9, 33_000), np.uint8),
        np.ones(33_000, np.float32),
    )
    blocks = list(binning._rebatch_into_blocks([chunk] * 4))
    assert [len(sales) for _, _, sales in blocks] == [60_000, 60_000, 12_000]
    assert sum(array.nbytes for array in blocks[0]) < 0.99 * 2**20
    assert all(bins.flags.f_contiguous for _, bins, _ in blocks)


def test_residuals_are_computed_only_for_rows_in_selected_leaves(block, monkeypatch):
    (_, bins, target), original_leaf_of, row_counts = block, trees.leaf_of, []

    def leaf_of_spy(matrix, *tree):
        row_counts.append(len(matrix))
        return original_leaf_of(matrix, *tree)

    monkeypatch.setattr(trees, "leaf_of", leaf_of_spy)
    current_tree = np.uint16([0, 0]), np.uint8([0, 2]), np.array([True, False])
    fitted_tree = np.uint16([0, 1]), np.uint8([0, 7]), np.float32([0.5, -4])
    weights = np.ones(trees.DRAWS, np.uint8)
    (inputs,) = trees._iter_histogram_inputs(
        [block], weights, np.uint32(1), *current_tree, [fitted_tree]
    )
    left = bins[:, 0] <= 2
    assert row_counts == [len(target), left.sum()]
    np.testing.assert_array_equal(
        inputs[-1], (target - np.where(bins[:, 1] > 7, -4, 0.5))[left] + 1j
    )


def test_rebatching_clusters_rows_by_most_predictive_feature():
    columns = np.random.default_rng(0).integers(
        0, 200, (3, 2 * binning.BLOCK_ROWS), np.uint8
    )
    sales = columns[1] + np.float32(0.1) * columns[2]
    low, high = binning._rebatch_into_blocks(
        [(np.arange(len(sales), dtype=np.uint32), columns, sales)]
    )
    assert low[1][:, 1].max() <= high[1][:, 1].min()
    hashes, bins, reordered_sales = map(np.concatenate, zip(low, high))
    np.testing.assert_array_equal(bins[hashes.argsort()], columns.T)
    np.testing.assert_array_equal(reordered_sales[hashes.argsort()], sales)


@pytest.mark.parametrize(("value", "leaf"), [(3, 0), (9, 63)])
def test_traversal_skips_unreachable_nodes(value, leaf):
    visited = []

    class ThresholdSpy(np.ndarray):
        def __getitem__(self, node):
            visited.append(node)
            return np.asarray(self)[node]

    matrix = np.full((40_000, 1), value, np.uint8)
    thresholds = np.full(64, 5, np.uint8)
    assert set(
        trees.leaf_of(matrix, np.zeros(64, np.uint16), thresholds.view(ThresholdSpy))
    ) == {leaf}
    assert len(visited) == 6


@pytest.fixture
def slow_sellers(spark):
    """Return 20,000 rows with 201 distinct feature vectors; half the rows have zero features and sales."""
    key_exprs = "'S' AS store_id", "string(id) AS item_id", "DATE '2020-01-01' AS date"
    groups_df = spark.range(0, 20_000, 1, 5).selectExpr(
        "id", "if(id < 10000, id % 200 + 1, 0) AS k"
    )
    return groups_df.selectExpr(
        *key_exprs, "k AS a", "k % 7 AS b", "k % 2 AS c", "k * k % 11 AS sales"
    )


def test_duplicate_rows_do_not_skew_shards(slow_sellers):
    with binned_rows(slow_sellers, FEATURES, 256) as binned:
        shard_sizes = (
            binned.shards.map(lambda block: len(block[2])).glom().map(sum).collect()
        )
    assert shard_sizes == pytest.approx([5000] * 4, rel=0.05)


def test_weighted_blocks_preserve_total_sample_weight_per_distinct_row():
    rng = np.random.default_rng(1)
    group_ids = np.append(rng.zipf(1.3, 30_000) % 5000, np.zeros(140_000, int))
    bins = np.column_stack([group_ids % 200, group_ids // 1000]).astype(np.uint8)
    sales = np.float32([0, -3, 0.5, 255, 40_000])[group_ids // 200 % 5]
    hashes = rng.integers(2**32, size=len(group_ids), dtype=np.uint32)

    def get_sample_weights(row_hashes, seed):
        return (row_hashes % 4 < seed).view(np.uint8)

    def sum_weights_by_row(blocks):
        table = np.concatenate([np.column_stack(block) for block in blocks])
        distinct_rows, inverse = np.unique(table[:, 1:], axis=0, return_inverse=True)
        return distinct_rows, np.bincount(inverse, table[:, 0])

    weighted_blocks = tallies._build_weighted_blocks(
        [(hashes, bins, sales)], [0, 1, 4], get_sample_weights
    )
    deserialized = [
        pickle.loads(pickle.dumps(weighted)) for weighted in weighted_blocks
    ]
    for seed in (0, 1, 4):
        actual = sum_weights_by_row(
            (weighted.weights_in(seed), *weighted[1:]) for weighted in deserialized
        )
        np.testing.assert_equal(
            actual,
            sum_weights_by_row([(get_sample_weights(hashes, seed), bins, sales)]),
        )
    assert not list(tallies._build_weighted_blocks([], [1], get_sample_weights))
