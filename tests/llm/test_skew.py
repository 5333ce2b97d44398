"""Test that the skew helpers match plain windows and joins while spreading work across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.llm import skew
from shelfcast.llm.components import connected_components
from shelfcast.llm.frames import deduplicate_by_id, unique_column_name
from tests.support import assert_same_table, frame, collect_sorted_rows, settings


@pytest.fixture
def hot(spark):
    """Skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(6000).withColumn("key", key)


def test_group_aggregates_match_window_and_spread_hot_key(spark, hot, no_broadcasts):
    result_df = skew.with_group_aggregates(hot, ["key"], "id", total=F.sum("id"))
    expected_df = hot.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert_same_table(result_df.select(*expected_df.columns), expected_df)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts = result_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 1200


@pytest.mark.parametrize("entries", [None, 250])
def test_lookup_join_matches_plain_join(spark, hot, entries):
    lookup_df = spark.range(0, 500, 2).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("next")
    )
    joined_df = skew.lookup_join(hot, lookup_df, "key", "id", "left", entries)
    assert_same_table(joined_df, hot.join(lookup_df, "key", "left"))


def test_prefix_sums_match_global_window(spark, hot):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = skew.with_prefix_sums(hot, [F.desc("key"), "id"], total=F.col("id"))
    preceding_window = Window.orderBy(F.desc("key"), "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    assert len(result_df.inputFiles()) > 4
    assert_same_table(
        result_df,
        hot.withColumn("total", F.zeroifnull(F.sum("id").over(preceding_window))),
    )


def test_preceding_sums_match_running_window(hot):
    bucketed_df = hot.withColumn("stretch", F.floor(F.col("id") / 700))

    def add_partial_sums(carried_sum, local_sum):
        return F.zeroifnull(carried_sum) + F.zeroifnull(local_sum)

    result_df = skew.with_preceding_aggregate(
        bucketed_df, ["key"], "stretch", ["id"], "id", F.sum, add_partial_sums
    )
    preceding_sum = F.sum("id").over(Window.partitionBy("key").orderBy("id")) - F.col(
        "id"
    )
    assert collect_sorted_rows(result_df, "id", "preceding") == collect_sorted_rows(
        hot.select("id", preceding_sum)
    )


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 10)
    assert 2000 <= skew.apply_bloom_filter(df, keys_df, "id").count() < 2010
    monkeypatch.setattr(skew, "SIEVE_ROWS", 16)
    assert keys_df.subtract(skew.apply_bloom_filter(df, keys_df, "id")).isEmpty()


def test_connected_components_on_permuted_path_and_star(spark):
    path = [(step * 17 % 41, (step + 1) * 17 % 41) for step in range(40)]
    star = [(200, node) for node in range(100, 201)]
    edges_df = frame(spark, "a bigint, b bigint", [*path, *star, (7, 7)])
    expected = [(node, 0) for node in range(1, 41)] + [
        (node, 100) for node in range(101, 201)
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_deduplicate_by_id_does_not_depend_on_row_order(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, None), (None, "d"), (None, "d")]
    results = [
        collect_sorted_rows(
            deduplicate_by_id(frame(spark, "id bigint, place string", input_rows), "id")
        )
        for input_rows in (rows, rows[::-1])
    ]
    assert results[0] == results[1]
    assert [id_ for id_, _ in results[0]] == [None, None, 1, 2, 3]


def test_unique_column_name_avoids_case_insensitive_collisions(spark):
    assert (
        unique_column_name(frame(spark, "Salt int, salt_ int", []), "salt") == "salt__"
    )
