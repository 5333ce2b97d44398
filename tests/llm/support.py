"""Helpers for the corpus tests. All text in these tests is synthetic."""

import random
import re

from pyspark.sql import DataFrame

from tests.support import frame, get_physical_plan

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def words(count: int, seed: int) -> list[str]:
    """Generate random words, with almost no overlap between different seeds."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**7)}" for _ in range(count)]


def make_documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return frame(spark, DOCUMENT_SCHEMA, enumerate(texts))


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
