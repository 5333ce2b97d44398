"""Jaccard similarity self-join of documents on their word n-gram sets, using MinHash LSH.

1. Compute MinHash signatures in one pass, with enough bands and rows to reach the target recall.
   Documents with identical n-gram sets are collapsed to a single representative.
2. Shuffle the band hashes. Documents that share a bucket become candidates; the rest are pruned.
3. Assign candidates to blocks of bounded size, keeping similar ones together. Two blocks that share
   a bucket form a *tile*, which receives only the documents that have a candidate match in it.
4. Verify each tile in one task on the full n-gram sets. Each pair belongs to only one tile, so
   matches can be counted and reduced to a spanning forest locally, without emitting a row per pair.

Buckets of any size are therefore fully verified, with the work spread across tasks. Exact
duplicates take linear time. Counting the matches in a *large cluster* (a group of near-duplicates
that spans several blocks) takes quadratic time. Deduplication needs no counts, so it first connects
each large cluster through one of its blocks and then verifies only what remains unconnected.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import defaults
from shelfcast.llm.batches import arrow_schema, rebatch_by_text_size
from shelfcast.llm.components import connected_components
from shelfcast.llm.frames import column, deduplicate_by_id, materialise, exclude_ids
from shelfcast.llm.minhash import (
    Banding,
    label_components,
    ngram_sets,
    jaccard_similarities,
)
from shelfcast.llm.skew import lookup_join, apply_bloom_filter, with_group_aggregates
from shelfcast.operators.stacking import union_all

_SKETCH_SCHEMA = "id bigint, fingerprint binary, ngrams bigint, buckets array<bigint>"
_TILE_KEY = ("low_block", "high_block")


@dataclass(frozen=True, kw_only=True)
class SimilarityConfig:
    """Match criteria and candidate search settings for the Jaccard join.

    Text is lower-cased and split into words on ASCII whitespace. ``recall`` is the probability of
    finding a pair exactly at ``threshold``; more similar pairs have higher recall. Block size is
    capped at roughly ``block_documents`` documents or ``block_ngrams`` n-grams.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_documents: int = 1024
    block_ngrams: int = 1_000_000
    seed: int = defaults.SEED

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1.")
        if min(self.ngram_words, self.block_documents, self.block_ngrams) < 1:
            raise ValueError("ngram_words and the block sizes must be positive.")

    @property
    def banding(self) -> Banding:
        """The LSH bands and rows needed to reach the target recall."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the fingerprint, size and band hashes of each text's n-gram set, if non-empty."""
    banding = config.banding
    schema = arrow_schema(_SKETCH_SCHEMA)

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets = ngram_sets(batch["text"], config.ngram_words)
            ids = batch["id"].filter([len(ngrams) > 0 for ngrams in sets])
            if sets := [ngrams for ngrams in sets if len(ngrams)]:
                fingerprints = [xxhash.xxh3_128_digest(ngrams) for ngrams in sets]
                buckets = list(banding.buckets(sets, config.seed))
                yield pa.record_batch(
                    [ids, fingerprints, [*map(len, sets)], buckets], schema
                )

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _collisions(sketches: DataFrame) -> DataFrame:
    """Return each ``id`` in a shared ``bucket``, with the bucket's minimum id as ``leader``."""
    bucket_entries = sketches.select("id", F.explode("buckets").alias("bucket"))
    collisions = with_group_aggregates(
        bucket_entries,
        ["bucket"],
        "id",
        having="members > 1",
        members=F.count("*"),
        leader=F.min("id"),
    )
    return collisions.drop("members")


def _block_id(part: Column) -> Column:
    return F.xxhash64("leader", "connected", part.cast("long"))


def _blocks(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each candidate a ``block`` by ``leader``, splitting groups that exceed the size limit.

    Candidates already known to be ``connected`` to their leader go in separate blocks.
    """
    num_parts = F.greatest(
        F.ceil(F.count("*") / config.block_documents),
        F.ceil(F.sum("ngrams") / config.block_ngrams),
    )
    with_parts = with_group_aggregates(
        candidates, ["leader", "connected"], "id", parts=num_parts
    )
    block_id = _block_id(F.pmod(F.xxhash64("id"), F.col("parts")))
    return materialise(with_parts.withColumn("block", block_id), "blocks")


def _route_candidates(collisions: DataFrame, blocks: DataFrame) -> DataFrame:
    """List the blocks each candidate must be compared with, as ``others``.

    These are all the blocks in the candidate's buckets, except that comparisons within a bucket's
    largest connected cluster (identified by ``crowd``) are skipped.
    """
    bucket_entries = collisions.drop("leader").join(blocks, "id")
    bucket_entries = bucket_entries.withColumn(
        "crowd", F.when(F.col("connected"), F.col("leader"))
    )
    largest_cluster = F.max_by(
        "crowd", F.when(F.col("connected"), F.struct("parts", "crowd"))
    )
    all_blocks = F.collect_set(F.struct("block", "crowd"))
    outside_blocks = F.filter(
        all_blocks, lambda block: ~block["crowd"].eqNullSafe(largest_cluster)
    )
    with_bucket_blocks = with_group_aggregates(
        bucket_entries,
        ["bucket"],
        "id",
        largest=largest_cluster,
        every=all_blocks["block"],
        outside=outside_blocks["block"],
    )
    target_blocks = F.flatten(
        F.collect_set(F.expr("if(crowd = largest, outside, every)"))
    )
    routes = with_bucket_blocks.groupBy("id", "copies", "block").agg(
        F.array_distinct(target_blocks).alias("others")
    )
    return materialise(routes.filter(F.size("others") > 0), "tile-routes")


def _route_to_first_block(large_clusters: DataFrame) -> DataFrame:
    """Build routes that compare every block of a cluster with that cluster's first block only."""
    first_block = _block_id(F.lit(0))
    all_blocks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), _block_id)
    target_blocks = F.when(F.col("block") == first_block, all_blocks).otherwise(
        F.array(first_block)
    )
    return large_clusters.select("id", "copies", "block", target_blocks.alias("others"))


def _verify_candidate_pairs(
    tile: pa.Table, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices and the Jaccard similarity of each unique matching pair in a tile."""
    block_ids = tile["block"].to_numpy()
    low_block, high_block = (tile[name][0].as_py() for name in _TILE_KEY)
    left = np.flatnonzero(block_ids == low_block)
    right = np.flatnonzero(block_ids == high_block)
    sets = [
        ngrams
        for batch in rebatch_by_text_size(tile.to_batches())
        for ngrams in ngram_sets(batch["text"], config.ngram_words)
    ]
    jaccard = jaccard_similarities(sets, left, right)
    is_match = jaccard >= config.threshold
    left_idx, right_idx = np.nonzero(
        np.triu(is_match, 1) if low_block == high_block else is_match
    )
    return left[left_idx], right[right_idx], jaccard[left_idx, right_idx]


class JaccardJoin:
    """Similarity self-join of ``docs`` with integer ids. The constructor runs the candidate search.

    Null, empty and blank texts never match. A text shorter than one n-gram matches texts with the
    same words. Texts are compared in full, without truncation. Rows are deduplicated by id, and
    rows with a null id are excluded from matching. Only the id and text columns are read, and empty
    input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        self._similarity = config
        self._id_column = id_column
        self._docs = deduplicate_by_id(docs, id_column)
        self._texts = self._docs.select(
            column(id_column).cast("long").alias("id"),
            column(text_column).alias("text"),
        ).dropna(subset="id")

        sketches = materialise(_compute_sketches(self._texts, config), "sketches")
        with_representatives = with_group_aggregates(
            sketches.drop("buckets"),
            ["fingerprint"],
            "id",
            representative=F.min("id"),
            copies=F.count("*"),
        )
        self._members = materialise(
            with_representatives.drop("fingerprint"), "equal-sets"
        )
        self._represented = self._members.filter("id != representative").select("id")
        unique_sketches = exclude_ids(sketches, self._represented, "id")
        self._collisions = materialise(_collisions(unique_sketches), "band-collisions")
        leaders = self._collisions.groupBy("id").agg(F.min("leader").alias("leader"))
        candidates = leaders.join(self._members, "id").withColumn(
            "connected", F.lit(False)
        )
        self._blocks = _blocks(candidates, config)

    def classes(self) -> DataFrame:
        """Return one row per document with its id, ``class_id`` and ``links``.

        ``class_id`` is the minimum id in the document's connected component. ``links`` counts the
        other documents that meet the similarity threshold, including exact duplicates.
        """
        summaries = self._summaries(self._all_routes)
        roots = connected_components(summaries.select("id", "root")).toDF("id", "root")
        matched = summaries.groupBy("id").agg(F.sum("links").alias("links"))
        matched = matched.join(roots, "id", "left").withColumnRenamed(
            "id", "representative"
        )
        members = lookup_join(self._members, matched, "representative", "id", "left")
        match_count = F.coalesce("links", F.lit(0)) + F.coalesce(
            F.col("copies") - 1, F.lit(0)
        )
        return (
            self._texts.select("id")
            .join(members, "id", "left")
            .select("id", F.coalesce("root", "representative", "id"), match_count)
            .toDF(self._id_column, "class_id", "links")
        )

    def membership(self) -> DataFrame:
        """Map each non-blank document's id to the minimum id with the same n-gram set."""
        return self._members.select(
            F.col("id").alias(self._id_column), "representative"
        )

    def pairs(self) -> DataFrame:
        """Return matching representatives as ``left_id`` < ``right_id``, with their ``jaccard``.

        The output is quadratic in the size of a near-duplicate cluster. Use :meth:`classes` to
        count matches without materialising the pairs.
        """
        config = self._similarity

        def find_pairs(tile: pa.Table) -> pa.Table:
            left_idx, right_idx, jaccard = _verify_candidate_pairs(tile, config)
            left_ids, right_ids = np.sort(
                tile["id"].to_numpy()[[left_idx, right_idx]], axis=0
            )
            return pa.table(
                {"left_id": left_ids, "right_id": right_ids, "jaccard": jaccard}
            )

        schema = "left_id bigint, right_id bigint, jaccard double"
        return (
            self._tiles(self._all_routes)
            .groupBy(*_TILE_KEY)
            .applyInArrow(find_pairs, schema)
        )

    def deduplicated(self) -> DataFrame:
        """Keep the document with the minimum id in each connected component, with all its columns.

        Rows with a null id are also kept.
        """
        blocks, forests = self._blocks, []
        large_clusters = blocks.filter("parts > 1")
        if not large_clusters.isEmpty():
            forests.append(
                self._summaries(_route_to_first_block(large_clusters)).select(
                    "id", "root"
                )
            )
            components = connected_components(forests[0]).toDF("id", "root")
            components = components.union(
                components.withColumn("id", F.col("root")).distinct()
            )
            regrouped = blocks.join(components, "id", "left").withColumns(
                {
                    "leader": F.coalesce("root", "leader"),
                    "connected": F.isnotnull("root"),
                }
            )
            blocks = _blocks(regrouped.drop("root", "parts", "block"), self._similarity)
        forests.append(
            self._summaries(_route_candidates(self._collisions, blocks)).select(
                "id", "root"
            )
        )
        duplicate_ids = (
            connected_components(union_all(forests))
            .select("node")
            .union(self._represented)
        )
        return exclude_ids(self._docs, duplicate_ids, self._id_column)

    @cached_property
    def _all_routes(self) -> DataFrame:
        return _route_candidates(self._collisions, self._blocks)

    def _tiles(self, routes: DataFrame) -> DataFrame:
        candidates = apply_bloom_filter(self._texts, routes, "id").join(
            routes.hint("merge"), "id"
        )
        return candidates.withColumn("other", F.explode("others")).select(
            F.least("block", "other").alias("low_block"),
            F.greatest("block", "other").alias("high_block"),
            "block",
            "id",
            "copies",
            "text",
        )

    def _summaries(self, routes: DataFrame) -> DataFrame:
        """Return each matched document's match count and component root (minimum id) per tile."""
        config = self._similarity

        def summarise_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("id")
            ids = tile["id"].to_numpy()
            copies = tile["copies"].to_numpy()
            left_idx, right_idx, _ = _verify_candidate_pairs(tile, config)
            src = np.append(left_idx, right_idx)
            dst = np.append(right_idx, left_idx)
            match_counts = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
            roots = ids[label_components(len(ids), left_idx, right_idx)]
            return pa.table({"id": ids, "root": roots, "links": match_counts}).filter(
                match_counts > 0
            )

        schema = "id bigint, root bigint, links bigint"
        summaries = (
            self._tiles(routes).groupBy(*_TILE_KEY).applyInArrow(summarise_tile, schema)
        )
        return materialise(summaries, "tile-summaries")
