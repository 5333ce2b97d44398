"""Salted join of a table with skewed join keys to a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.workspace import checkpointed

ROWS_PER_SALT = 50_000

# With this many salts, a key is already distributed across all shuffle partitions.
_MAX_SALTS = 100_000

# Maximum number of hot keys to broadcast. Each takes two numbers: its hash and its salt count.
BROADCAST_KEYS = 1_000_000


def salted_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join ``rows`` to ``lookup``, salting each hot key to split it across tasks.

    A counting pass over the join keys finds those with more than ``rows_per_salt`` rows.
    Their rows are salted by a hash of ``spread_by``, and only their lookup rows are replicated,
    once per salt. If there are too many hot keys to broadcast, every key is salted and its lookup
    rows are replicated for the salts that occur. Neither side has to fit in memory, and the result
    is the same as an unsalted join.
    """
    key_hash = F.xxhash64(*keys)
    salted_keys = [*keys, "_salt"]
    required_salts = F.least(
        F.ceil(F.count("*") / rows_per_salt), F.lit(_MAX_SALTS)
    ).alias("_salts")
    hot_keys = checkpointed(
        rows.groupBy(key_hash.alias("_key")).agg(required_salts).filter("_salts > 1")
    )
    hot_key_count, max_salt_count = hot_keys.agg(F.count("*"), F.max("_salts")).first()
    if not hot_key_count:
        return rows.join(lookup, list(keys), "left")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", key_hash).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

    if hot_key_count <= BROADCAST_KEYS:
        salt_count = F.coalesce("_salts", F.lit(1))
        salted_rows = add_salt(rows, F.pmod(F.xxhash64(*spread_by), salt_count))
        replicated_lookup = add_salt(
            lookup, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
    else:
        salted_rows = rows.withColumn(
            "_salt", F.pmod(F.xxhash64(*spread_by), F.lit(max_salt_count))
        )
        replicated_lookup = (
            salted_rows.select(salted_keys).distinct().join(lookup, list(keys))
        )
    return salted_rows.join(replicated_lookup, salted_keys, "left").drop("_salt")
