"""Weighted mixing of data sources, using only built-in Spark expressions.

1. Allocate the word budget across sources by weight, subject to a cap on repeats.
2. Shuffle and concatenate each source's documents, reshuffling every epoch, and pack the stream
   into fixed-size blocks up to the source's target.
3. Distribute these exact block quotas across output shards with a tree of hypergeometric draws.
4. Give each shard a disjoint range of every source's permuted blocks, and shuffle within the shard.

The texts are scanned once, to count words. No step collects all of a source's documents, or all
sources, in a single task, so a source can be as large as a crawl or as small as one host.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import defaults
from shelfcast.llm.frames import (
    broadcast_if_small,
    column,
    deduplicate_by_id,
    unique_column_name,
    materialise,
)
from shelfcast.llm.hypergeometric import split_quotas
from shelfcast.llm.skew import (
    num_salt_buckets,
    lookup_join,
    with_preceding_aggregate,
    with_prefix_sums,
)

# A prime larger than any block count, so modular multiplication by it permutes the block indices.
_PRIME = 1_000_000_000_000_000_003


@dataclass(frozen=True, kw_only=True)
class MixtureConfig:
    """Word budget and sharding settings for a mixture.

    The budget is ``budget_share`` times the corpus word count, and each document is used at most
    ``max_repeats`` times. A shard holds at most ``shard_blocks`` blocks of ``block_words`` words.
    There are at least ``min_shards`` shards, provided each gets a block.
    """

    budget_share: float = 1.5
    max_repeats: int = 2
    block_words: int = 1024
    shard_blocks: int = 4096
    min_shards: int = 64
    seed: int = defaults.SEED

    def __post_init__(self) -> None:
        counts = (
            self.max_repeats,
            self.block_words,
            self.shard_blocks,
            self.min_shards,
        )
        if min(counts) < 1 or not self.budget_share > 0:
            raise ValueError("The sizes of a mix must be positive.")


DEFAULT_MIXTURE_CONFIG = MixtureConfig()


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last."""
    sources = docs.select(column(source_column).alias("source")).distinct()
    indexed_sources = with_prefix_sums(
        sources, [F.asc_nulls_last("source")], place=F.lit(1)
    )
    weight_idx = (F.col("place") % len(weights)).cast("int")
    return indexed_sources.select(
        "source", F.get(F.lit([*map(float, weights)]), weight_idx).alias("weight")
    )


def _allocate_budget(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's capacity.

    This is water-filling: sources saturate in ascending order of capacity per unit weight. For each
    source, assuming all earlier ones are saturated gives a candidate rate (words per unit weight)
    for the rest, and the maximum candidate is the true rate. The prefix sums run in the opposite
    order, starting from the source that saturates last.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * config.max_repeats
    # Decimal sums are exact, so the targets don't depend on how the sources are partitioned.
    cumulative = with_prefix_sums(
        sources,
        [F.try_divide(capacity, weight).desc_nulls_first(), "key"],
        source_no=F.lit(1),
        lasting_supply=capacity,
        lasting_weight=weight.cast("decimal(27, 15)"),
    )
    total_words = cumulative.agg(F.zeroifnull(F.sum("source_size"))).first()[0]
    saturated_words = (
        total_words * config.max_repeats - F.col("lasting_supply") - capacity
    )
    words_per_weight = (total_words * config.budget_share - saturated_words) / (
        F.col("lasting_weight") + weight
    )
    rate = cumulative.agg(
        F.zeroifnull(F.max(F.when(weight > 0, words_per_weight)))
    ).first()[0]
    return (
        cumulative.withColumn("target", F.least(capacity.cast("double"), weight * rate))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("quota") / config.block_words))
        .drop("lasting_supply", "lasting_weight")
    )


class Mixture:
    """A weighted mixture of ``docs``. The constructor eagerly computes the budget allocation.

    ``weights`` has the columns ``source`` and ``weight``. Null is treated as a regular source.
    Weights must be below 1e12 and are significant to 15 decimal places. Sources without a positive,
    finite weight contribute nothing, nor do null, empty or blank texts. If the sources can't fill
    the budget, the mixture is smaller. Long texts span multiple blocks. Rows are deduplicated by
    id, and rows with a null id are dropped. Empty input produces empty results. The output is
    deterministic for the same rows and seed.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        config: MixtureConfig = DEFAULT_MIXTURE_CONFIG,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        self._recipe = config
        self._id_column = id_column
        self._docs = deduplicate_by_id(docs, id_column).filter(
            column(id_column).isNotNull()
        )
        # Wrap the source in a struct to make the join key null-safe.
        doc_sizes = self._docs.select(
            column(id_column).alias("id"),
            F.struct(column(source_column).alias("source")).alias("key"),
            word_count(column(text_column)).alias("size"),
        )
        doc_sizes = materialise(doc_sizes, "document-sizes")

        valid_weights = weights.filter(
            (F.col("weight") > 0) & (F.col("weight") < math.inf)
        )
        source_weights = valid_weights.groupBy(F.struct("source").alias("key")).agg(
            F.max("weight").cast("double").alias("weight")
        )
        sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        sources = sources.join(source_weights, "key", "left").fillna({"weight": 0.0})
        self._sources = materialise(_allocate_budget(sources, config), "source-targets")
        totals = self._sources.agg(F.count("*"), F.zeroifnull(F.sum("blocks")))
        self._source_count, self._block_count = totals.first()
        self._sized = lookup_join(
            doc_sizes, self._sources, "key", "id", entries=self._source_count
        )

    @property
    def shard_count(self) -> int:
        """The number of output shards. Shard sizes differ by at most one block."""
        required_shards = math.ceil(self._block_count / self._recipe.shard_blocks)
        return max(required_shards, min(self._recipe.min_shards, self._block_count), 1)

    def spans(self) -> DataFrame:
        """Return the mixture's exact word layout, with one row per document span in a block.

        ``shard`` and ``position`` locate the block. The span starts at word ``offset`` in the block
        and covers ``words`` words of the document from ``first_word``. ``epoch`` distinguishes
        repeats of a document.
        """
        return self._spans().select(
            "shard",
            "position",
            "offset",
            "key.source",
            F.col("id").alias(self._id_column),
            "epoch",
            "first_word",
            "words",
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, ``target`` and words ``taken``."""
        words_used = self._spans().groupBy("id").agg(F.sum("words").alias("taken"))
        return self._sized.join(words_used, "id", "left").select(
            F.col("id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "key.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixture as whole documents with all columns, one sorted partition per shard.

        A document is emitted for each span that contains its middle word, so repeated documents
        have multiple rows and each source deviates from its target by at most half a document.
        """
        midpoint_offset = F.shiftright("size", 1) - F.col("first_word")
        midpoint_spans = self._spans().filter(
            midpoint_offset.between(0, F.col("words") - 1)
        )
        position_column = unique_column_name(self._docs, "place")
        positions = midpoint_spans.select(
            F.struct("shard", "position", "offset", "id").alias(position_column)
        )
        positions = broadcast_if_small(materialise(positions, "mix-places"))
        return (
            self._docs.join(
                positions, column(self._id_column) == F.col(position_column)["id"]
            )
            .repartitionById(
                self.shard_count, F.col(position_column)["shard"].cast("int")
            )
            .sortWithinPartitions(position_column)
            .drop(position_column)
        )

    def _spans(self) -> DataFrame:
        # Force a sort-merge join: the blocks are generated from a single row, so Spark would
        # underestimate their size and broadcast them.
        block_assignments = self._dealt_blocks().hint("merge")
        return self._block_contents().join(block_assignments, ["source_no", "block"])

    def _block_contents(self) -> DataFrame:
        """Pack each source's stream of shuffled documents into numbered blocks."""
        block_size = self._recipe.block_words
        epochs = F.sequence(F.lit(0), F.expr("(quota - 1) div source_size").cast("int"))
        doc_epochs = (
            self._sized.filter("size > 0 AND quota > 0")
            .withColumn("epoch", F.explode(epochs))
            .withColumn("lot", F.xxhash64(F.lit(self._recipe.seed), "epoch", "id"))
            .withColumn(
                "stretch",
                F.shiftright("lot", 64 - num_salt_buckets(self._sized).bit_length()),
            )
        )
        stream = with_preceding_aggregate(
            doc_epochs,
            keys=["source_no", "epoch"],
            stretch="stretch",
            order=["lot", "id"],
            value="size",
            aggregate=F.sum,
            combine=lambda prior_sum, local_sum: F.zeroifnull(prior_sum)
            + F.zeroifnull(local_sum),
        )
        blocks = F.expr(
            f"sequence(start div {block_size}, (stop - 1) div {block_size})"
        )
        block_start = F.col("block") * block_size
        span_start = F.greatest("start", block_start)
        span_stop = F.least("stop", block_start + block_size)
        return (
            stream.withColumn("start", F.expr("epoch * source_size + preceding"))
            .filter("start < quota")
            .withColumn("stop", F.expr("least(start + size, quota)"))
            .withColumn("block", F.explode(blocks))
            .withColumn("offset", span_start - block_start)
            .withColumn("first_word", span_start - F.col("start"))
            .withColumn("words", span_stop - span_start)
        )

    def _dealt_blocks(self) -> DataFrame:
        """Assign each block a ``shard`` and a ``position`` within that shard."""
        seed = F.lit(self._recipe.seed)
        quotas = self._sources.select("source_no", "blocks")
        block_counts = quotas.toDF("source_no", "count")
        ranges = split_quotas(
            block_counts, self._block_count, self.shard_count, self._recipe.seed
        )
        ranges = lookup_join(
            ranges, quotas, "source_no", "shard", entries=self._source_count
        )
        permuted_idx = F.col("draw").cast("decimal(18)") * _PRIME + F.xxhash64(
            seed, "source_no"
        )
        sort_key = F.xxhash64(seed, "source_no", "block")
        shard_window = Window.partitionBy("shard").orderBy(
            sort_key, "source_no", "block"
        )
        return (
            ranges.withColumn(
                "draw", F.explode(F.expr("sequence(first, first + count - 1)"))
            )
            .withColumn("block", F.pmod(permuted_idx, F.col("blocks")).cast("long"))
            .withColumn("position", F.row_number().over(shard_window) - 1)
            .select("source_no", "block", "shard", "position")
        )
