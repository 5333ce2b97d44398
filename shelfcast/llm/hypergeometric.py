"""Exact quota allocation to shards by a tree of hypergeometric draws, using built-in expressions.

The root holds every source's quota. Each node uses one multivariate hypergeometric draw to fill the
left half of its shards exactly to capacity, and assigns the remaining items to the right half. The
leaves have the same distribution as a global random shuffle split into shards, without moving any
items. All randomness is derived from hashes, so task retries are deterministic.

A node is stored as one row per *bundle* (a group of sources), each covering a contiguous range of
the node's items. Each row independently computes how many of the node's drawn items precede each
end of its range. Adjacent bundles hash the same keys and so agree on their shared boundary, which
means a node's bundles never need to be co-located.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.skew import with_prefix_sums

SOURCES_PER_BUNDLE = 256

# Truncate the tails at this many standard deviations from the mean, plus a fixed margin. Outcomes
# beyond that have a probability below the resolution of the random numbers.
_TAIL_CUTOFF_STDDEVS = 9
_TAIL_CUTOFF_MARGIN = 20

# Number of tree levels between repartitions.
_LEVELS_PER_STAGE = 5


def _sample_gumbel(*key: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(*key), 12) + 0.5) / 2.0**52
    return -F.log(-F.log(uniform))


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample how many ``successes`` appear in ``draws`` from ``population`` without replacement.

    Uses the Gumbel-max trick: one pass over the outcomes tracks the unnormalised log probability
    and takes the argmax after adding Gumbel noise. The result is deterministic for a given ``key``.
    """
    success_rate = successes / F.greatest(population, F.lit(1))
    mean = draws * success_rate
    cutoff = (
        _TAIL_CUTOFF_STDDEVS * F.sqrt(mean * (1 - success_rate)) + _TAIL_CUTOFF_MARGIN
    )
    low = F.greatest(F.lit(0), draws + successes - population, F.floor(mean - cutoff))
    high = F.least(draws, successes, F.ceil(mean + cutoff))

    def make_state(log_prob: Column, max_score: Column, outcome: Column) -> Column:
        return F.struct(
            log_prob.alias("weight"), max_score.alias("best"), outcome.alias("outcome")
        )

    def score_outcome(acc: Column, count: Column) -> Column:
        score = acc["weight"] + _sample_gumbel(key, count)
        remaining_failures = population - successes - draws + count
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (remaining_failures + 1)
        )
        outcome = F.when(score > acc["best"], count).otherwise(acc["outcome"])
        return make_state(
            acc["weight"] + F.log(pmf_ratio), F.greatest(acc["best"], score), outcome
        )

    initial = make_state(F.lit(0.0), F.lit(float("-inf")), F.lit(0).cast("long"))
    return F.aggregate(F.sequence(low, high), initial, score_outcome)["outcome"]


def sample_multivariate_hypergeometric(
    counts: Column, population: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of ``draws`` items fall in each category, given the category ``counts``.

    ``population`` is the sum of the counts. Each category is sampled from the population and draws
    remaining after the previous categories.
    """

    def make_state(population: Column, draws: Column, drawn: Column) -> Column:
        return F.struct(
            population.alias("population"), draws.alias("draws"), drawn.alias("drawn")
        )

    def sample_category(acc: Column, count: Column) -> Column:
        category_key = F.xxhash64(key, F.size(acc["drawn"]))
        outcome = sample_hypergeometric(
            acc["population"], count, acc["draws"], category_key
        )

        def update_state(num_drawn: Column) -> Column:
            drawn = F.array_append(acc["drawn"], num_drawn)
            return make_state(
                acc["population"] - count, acc["draws"] - num_drawn, drawn
            )

        # Wrap the outcome in a single-element array so it is evaluated once, although used twice.
        return F.transform(F.array(outcome), update_state)[0]

    initial = make_state(
        population.cast("long"), draws.cast("long"), F.array().cast("array<bigint>")
    )
    return F.aggregate(counts, initial, sample_category)["drawn"]


def count_draws_in_prefix(
    length: Column, population: Column, draws: Column, key: Column
) -> Column:
    """Count how many of the first ``length`` items of ``population`` are in a sample of ``draws``.

    Bisects the range until a boundary reaches ``length``, splitting its draws between the halves
    with one hypergeometric sample per step. For a given ``key``, all prefix lengths are therefore
    consistent with the same sampled items.
    """

    def make_state(low: Column, high: Column, before: Column, within: Column) -> Column:
        fields = {"low": low, "high": high, "before": before, "within": within}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def bisect(acc: Column, _: Column) -> Column:
        low, high, before, within = (
            acc[name] for name in ("low", "high", "before", "within")
        )
        mid = F.shiftright(low + high, 1)
        outcome = sample_hypergeometric(
            high - low, mid - low, within, F.xxhash64(key, low, high)
        )

        def select_half(left_draws: Column) -> Column:
            right = make_state(mid, high, before + left_draws, within - left_draws)
            return F.when(
                length < mid, make_state(low, mid, before, left_draws)
            ).otherwise(right)

        needs_split = (low < length) & (length < high)
        return F.when(
            needs_split, F.transform(F.array(outcome), select_half)[0]
        ).otherwise(acc)

    def finish(acc: Column) -> Column:
        return acc["before"] + F.when(length == acc["high"], acc["within"]).otherwise(0)

    initial = make_state(F.lit(0), population, F.lit(0), draws)
    return F.aggregate(
        F.sequence(F.lit(1), F.length(F.bin(population))), initial, bisect, finish
    )


def _quota_struct(source: Column, first: Column, count: Column) -> Column:
    return F.struct(
        source.alias("source_no"), first.alias("first"), count.alias("count")
    )


def _make_node_splitter(
    total: int, num_shards: int, seed: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that splits each row between its node's left and right children.

    A node covers the shards in ``[low, high)``, and a row covers that node's items in
    ``[start, stop)``.
    """

    def get_shard_offset(shard: Column) -> Column:
        return shard * (total // num_shards) + F.least(shard, F.lit(total % num_shards))

    def make_child(
        *bounds: Column, quota_fn: Callable[[Column, Column], Column]
    ) -> Column:
        quotas = F.filter(
            F.zip_with("quotas", "drawn", quota_fn), lambda quota: quota["count"] > 0
        )
        names = ("low", "high", "start", "stop", "quotas")
        return F.struct(
            *(value.alias(name) for value, name in zip((*bounds, quotas), names))
        )

    def make_left_quota(quota: Column, count: Column) -> Column:
        return _quota_struct(quota["source_no"], quota["first"], count)

    def make_right_quota(quota: Column, count: Column) -> Column:
        return _quota_struct(
            quota["source_no"], quota["first"] + count, quota["count"] - count
        )

    low, high, start, stop = map(F.col, ("low", "high", "start", "stop"))
    mid = F.shiftright(low + high + 1, 1)
    population, draws = (
        get_shard_offset(shard) - get_shard_offset(low) for shard in (high, mid)
    )
    key = F.xxhash64(F.lit(seed), low, high)
    left_bounds = F.transform(
        F.array(start, stop), lambda n: count_draws_in_prefix(n, population, draws, key)
    )
    left_start = F.col("ends")[0]
    left_stop = F.col("ends")[1]
    left_counts = sample_multivariate_hypergeometric(
        F.col("quotas.count"),
        stop - start,
        left_stop - left_start,
        F.xxhash64(key, start),
    )
    left = make_child(low, mid, left_start, left_stop, quota_fn=make_left_quota)
    right = make_child(
        mid, high, start - left_start, stop - left_stop, quota_fn=make_right_quota
    )

    def split_nodes(nodes: DataFrame) -> DataFrame:
        nodes = nodes.withColumn("ends", left_bounds).withColumn("drawn", left_counts)
        return nodes.select(F.inline(F.array(left, right))).filter(start < stop)

    return split_nodes


def split_quotas(
    quotas: DataFrame,
    total: int,
    num_shards: int,
    seed: int,
    bundle_size: int = SOURCES_PER_BUNDLE,
) -> DataFrame:
    """Allocate ``total`` items, given as ``source_no`` and ``count``, to equally sized shards.

    Each output row assigns ``count`` items of ``source_no``, starting at offset ``first``, to one
    ``shard``. A source's ranges are disjoint and sum exactly to its quota. No row ever holds more
    than ``bundle_size`` sources, regardless of the total number of sources.
    """
    zero = F.lit(0).cast("long")
    root_quota = _quota_struct(F.col("source_no"), zero, F.col("count").cast("long"))
    bundles = (
        quotas.filter("count > 0")
        .groupBy(F.floor(F.col("source_no") / bundle_size).alias("bundle"))
        .agg(
            F.sum("count").alias("items"),
            F.sort_array(F.collect_list(root_quota)).alias("quotas"),
        )
    )
    nodes = with_prefix_sums(bundles, ["bundle"], start=F.col("items")).withColumns(
        {
            "low": zero,
            "high": zero + num_shards,
            "stop": F.col("start") + F.col("items"),
        }
    )
    split_nodes = _make_node_splitter(total, num_shards, seed)
    # The data is small but CPU-intensive, so Spark must not size partitions by bytes.
    num_partitions = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for level in range((num_shards - 1).bit_length()):
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(num_partitions, "low", "start")
        nodes = split_nodes(nodes)
    return nodes.select(F.col("low").alias("shard"), F.inline("quotas"))
