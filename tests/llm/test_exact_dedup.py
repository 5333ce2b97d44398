"""Test that progressive refinement groups exactly the texts that match, ignoring whitespace."""

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.exact_dedup import drop_exact_duplicates, assign_duplicate_groups
from tests.llm.support import DOCUMENT_SCHEMA, assert_native_plan, make_documents
from tests.support import frame, collect_sorted_rows

LONG_TEXT = "x" * 300_000


@pytest.mark.parametrize("prefix_chars", [1, 256])
def test_groups_duplicates_and_keeps_highest_id(spark, prefix_chars):
    cases = [
        ("ab c", 1, 3),
        ("a\tb\r\nc", 1, 3),
        (" a b\x0bc", 1, 3),
        ("abd", 3, 1),
        ("Abc", 4, 1),
        ("ab\N{NO-BREAK SPACE}c", 5, 1),
        (None, 8, 3),
        ("", 8, 3),
        ("\x0c", 8, 3),
        (LONG_TEXT + "1", 9, 2),
        (LONG_TEXT + "2", 10, 1),
        (LONG_TEXT + "1", 9, 2),
    ]
    docs_df = make_documents(spark, [text for text, *_ in cases])
    groups_df = assign_duplicate_groups(docs_df, prefix_chars=prefix_chars)
    expected = [
        (id_, keep_id, size, id_ == keep_id)
        for id_, (_, keep_id, size) in enumerate(cases)
    ]
    assert collect_sorted_rows(groups_df) == expected
    assert_native_plan(groups_df)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(
    spark, no_broadcasts
):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, "b "), (None, "a")]
    extra_cols = {
        name: F.lit(0) for name in ("id", "length", "digest", "keep_id", "listed")
    }
    docs_df = frame(spark, DOCUMENT_SCHEMA, rows).withColumns(extra_cols)
    assert collect_sorted_rows(assign_duplicate_groups(docs_df)) == [
        (1, 1, 1, True),
        (2, 3, 2, False),
        (3, 3, 2, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "a"),
        (1, "a"),
        (3, "b "),
    ]


def test_handles_skewed_duplicate_group(spark):
    text = F.when(F.col("id") % 3 == 1, "same").otherwise(F.col("id").cast("string"))
    groups_df = assign_duplicate_groups(
        spark.range(9000).select("id", text).toDF("doc_id", "text")
    )
    summary_df = groups_df.groupBy("group_size").agg(
        F.count("*"), F.count_if("kept"), F.min("keep_id")
    )
    assert collect_sorted_rows(summary_df) == [(1, 6000, 6000, 0), (3000, 3000, 1, 1)]


def test_empty_input_returns_no_groups(spark):
    assert assign_duplicate_groups(make_documents(spark, [])).collect() == []
