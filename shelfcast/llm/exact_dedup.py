"""Exact text deduplication by progressive refinement, using only built-in expressions.

Duplicate candidates are narrowed down by length, then by prefix hash. Only the remaining
candidates are read again and grouped by the SHA-256 of their full text. Texts are never shuffled,
and no group is collected into a single task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import (
    WHITE_SPACE,
    column,
    deduplicate_by_id,
    materialise,
    exclude_ids,
)
from shelfcast.llm.skew import apply_bloom_filter, with_group_aggregates

PREFIX_CHARS = 256


def normalise_text(text: Column, ignored_chars: str = WHITE_SPACE) -> Column:
    """Remove ``ignored_chars`` from the text, treating null as an empty string."""
    non_null_text = F.coalesce(text, F.lit(""))
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), ignored_chars, non_null_text
    )


def _filter_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return with_group_aggregates(df, keys, "id", "alike > 1", alike=F.count("*")).drop(
        "alike"
    )


def _find_duplicate_groups(
    texts: DataFrame, ignored_chars: str, prefix_chars: int
) -> DataFrame:
    """Return ``id``, ``keep_id`` and ``group_size`` for each document that has a duplicate."""
    normalised = normalise_text(F.col("text"), ignored_chars)
    fingerprints = texts.select("id", normalised.alias("content")).select(
        "id",
        F.octet_length("content").alias("length"),
        F.xxhash64(F.substring("content", 1, prefix_chars)).alias("prefix"),
    )
    same_length = _filter_duplicate_keys(
        materialise(fingerprints, "text-outlines"), ["length"]
    )
    candidates = materialise(
        _filter_duplicate_keys(same_length, ["length", "prefix"]).select("id"),
        "suspects",
    )

    digests = apply_bloom_filter(texts, candidates, "id").select(
        "id",
        F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
        F.unhex(F.sha2(normalised, 256)).alias("digest"),
    )
    groups = with_group_aggregates(
        materialise(digests.join(candidates, "id", "left_semi"), "text-digests"),
        ["digest"],
        "id",
        having="group_size > 1",
        keep_id=F.min_by("id", F.struct(-F.col("chars"), "id")),
        group_size=F.count("*"),
    )
    return groups.select("id", "keep_id", "group_size")


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    return texts.filter(F.isnotnull("id"))


def assign_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignored_chars: str = WHITE_SPACE,
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return one row per document with its id, ``keep_id``, ``group_size`` and ``kept``.

    Texts of any length are duplicates if they match after removing ``ignored_chars``, so null,
    empty and blank texts form one group. Each group keeps the text with the most characters,
    breaking ties by smallest id. ``prefix_chars`` affects only performance. Rows that share an id
    count as one document, and rows with a null id are excluded. No other column is read, and empty
    input gives an empty result.
    """
    texts = _texts(deduplicate_by_id(docs, id_column), id_column, text_column)
    keep_id = F.coalesce("keep_id", "id")
    return (
        texts.select("id")
        .join(_find_duplicate_groups(texts, ignored_chars, prefix_chars), "id", "left")
        .select(
            "id", keep_id, F.coalesce("group_size", F.lit(1)), keep_id == F.col("id")
        )
        .toDF(id_column, "keep_id", "group_size", "kept")
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignored_chars: str = WHITE_SPACE,
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return the full rows kept by :func:`assign_duplicate_groups`, plus rows with a null id."""
    docs = deduplicate_by_id(docs, id_column)
    groups = _find_duplicate_groups(
        _texts(docs, id_column, text_column), ignored_chars, prefix_chars
    )
    duplicate_ids = materialise(groups.filter("id != keep_id").select("id"), "copies")
    return exclude_ids(docs, duplicate_ids, id_column)
