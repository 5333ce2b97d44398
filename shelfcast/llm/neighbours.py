"""Approximate maximum inner product search (MIPS) over balanced posting lists.

The design follows Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest
Neighbor Search" (2021).

1. Centroids of balanced clusters are fitted on a bounded sample and linked in a graph.
2. Each vector is assigned to its nearest posting list. Boundary vectors are replicated to others.
3. A query traverses the graph and probes the lists within a given ratio of the nearest distance.
   The ratio is tuned against a brute-force search on a sample of the queries.
4. Queries and postings are cogrouped into tiles of bounded size. Large or hot lists get more tiles.

Vectors are augmented with one extra coordinate so that they all have the same norm, which reduces
MIPS to nearest neighbour search. Scores are always computed from the original vectors.
"""

import logging
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import defaults
from shelfcast.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    row_batch_slices,
    l2_normalise,
)
from shelfcast.llm.frames import column, deduplicate_by_id, materialise

log = logging.getLogger(__name__)

_HITS_SCHEMA = "query_id bigint, id bigint, score double"
_TILE_KEY = ("list", "page", "wave")

# Candidate distance ratios for tuning. The last one probes every posting list.
_DISTANCE_RATIOS = [1.0, *(1 + 1e-4 * 1.05**step for step in range(300)), math.inf]


@dataclass(frozen=True, kw_only=True)
class IndexConfig:
    """Configuration for a vector index.

    An index of ``n`` vectors has ``sqrt(n)`` posting lists. Centroids are fitted on at most
    ``sample_size`` vectors, and the list count is capped at a quarter of the sample. Each vector is
    stored in up to ``max_replicas`` lists within ``boundary_ratio`` times the distance to its
    nearest centroid. A tile holds up to roughly ``tile_rows`` vectors and as many queries.
    """

    sample_size: int = 65_536
    max_replicas: int = 4
    boundary_ratio: float = 1.1
    tile_rows: int = 4096
    seed: int = defaults.SEED

    def __post_init__(self) -> None:
        if (
            min(
                self.sample_size, self.max_replicas, self.boundary_ratio, self.tile_rows
            )
            < 1
        ):
            raise ValueError("The sizes and the boundary ratio must be at least 1.")


DEFAULT_INDEX_CONFIG = IndexConfig()


class TuningResult(NamedTuple):
    """A distance ratio and the recall it achieved on the sampled queries."""

    ratio: float
    recall: float


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``id``, ``vector`` and ``length`` of rows with an id and a finite, non-zero vector."""
    df = vectors.select(column(id_column).cast("long"), column(vector_column))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = deduplicate_by_id(df.toDF("id", "vector"), "id").withColumn(
        "length", F.sqrt(squared_norm)
    )
    return df.filter(
        F.isnotnull("id") & (F.col("length") > 0) & (F.col("length") < math.inf)
    )


def _sample_rows(df: DataFrame, num_rows: int, sample_size: int, seed: int) -> pa.Table:
    """Sample up to ``sample_size`` rows deterministically, regardless of partitioning."""
    position = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / 2.0**53 * num_rows
    )
    return (
        df.filter(position < sample_size + 64)
        .orderBy(position, "id")
        .limit(sample_size)
        .toArrow()
    )


def _to_matrix(batch: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Convert the vectors to a float64 matrix, zero-padded or truncated to ``dimensions``."""
    vectors = pc.list_slice(batch["vector"], 0, dimensions)
    mask = np.arange(dimensions) < np.asarray(pc.list_value_length(vectors))[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = np.asarray(pc.list_flatten(vectors))
    return matrix


def _search_top_k(
    queries: pa.Table,
    postings: pa.Table | pa.RecordBatch,
    dimensions: int,
    k: int,
    skip_own: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` hits in ``postings`` for each query.

    A matrix multiplication selects the candidates. Its rounding error depends on a vector's
    position, so candidates are rescored with a fixed summation order. Duplicate vectors then get
    identical scores, even across tiles.
    """
    ids = np.asarray(postings["id"])
    vectors = _to_matrix(postings, dimensions)
    max_norm = np.linalg.norm(vectors, axis=1).max()
    kth = min(k + skip_own, len(ids))
    for chunk in row_batch_slices(len(queries), len(ids)):
        query_ids = np.asarray(queries[chunk]["id"])
        query_vectors = _to_matrix(queries[chunk], dimensions)
        approx_scores = query_vectors @ vectors.T
        tolerance = (
            1e-15 * dimensions * max_norm * np.linalg.norm(query_vectors, axis=1)
        )
        is_candidate = (
            approx_scores
            >= (np.partition(approx_scores, -kth, axis=1)[:, -kth] - tolerance)[:, None]
        )
        if skip_own:
            is_candidate &= query_ids[:, None] != ids
        query_idx, row_idx = np.nonzero(is_candidate)
        scores = np.zeros(len(query_idx))
        for query_coords, vector_coords in zip(query_vectors.T, vectors.T):
            scores += query_coords[query_idx] * vector_coords[row_idx]
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        hits = {
            "query_id": query_ids[query_idx[top_k]],
            "id": ids[row_idx[top_k]],
            "score": scores[top_k],
        }
        yield pa.record_batch(hits)


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` distinct hits per query. Spark also applies the limit before shuffling."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = hits.withColumn("rank", F.dense_rank().over(window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "id", "score").distinct()


class VectorIndex:
    """An index over ``vectors`` with integer ids. Construction materialises the posting lists.

    Null, empty and zero vectors, vectors with a null or non-finite element, and rows with a null id
    are ignored, both when indexing and when querying. Rows are deduplicated by id, and shorter
    vectors are zero-padded. Only the id and vector columns are read.
    """

    def __init__(
        self,
        vectors: DataFrame,
        settings: IndexConfig = DEFAULT_INDEX_CONFIG,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ):
        self._settings = settings
        self._columns = (id_column, vector_column)
        valid_vectors = _filter_valid_vectors(vectors, *self._columns)
        num_vectors, dimensions, max_norm = valid_vectors.agg(
            F.count("*"), F.max(F.size("vector")), F.max("length")
        ).first()
        self._dimensions = dimensions or 1
        self._longest = max_norm or 1.0

        self._graph = CentroidGraph(self._centroids(valid_vectors, num_vectors))
        self.postings = materialise(self._assigned(valid_vectors), "posting-lists")
        self._home_sizes = np.zeros(len(self._graph.centroids), np.int64)
        list_sizes = self.postings.filter("home").groupBy("list").count().toArrow()
        self._home_sizes[list_sizes["list"].to_numpy()] = list_sizes["count"].to_numpy()

    def tune(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        skip_own: bool = True,
        sample_size: int = 512,
    ) -> TuningResult:
        """Find the smallest distance ratio reaching ``recall`` on up to ``sample_size`` queries.

        Ground truth comes from one brute-force pass over all vectors. A true neighbour is retrieved
        if and only if the query probes one of its posting lists.
        """
        queries = _filter_valid_vectors(queries, *self._columns)
        sample = _sample_rows(
            queries, queries.count(), sample_size, self._settings.seed + 1
        )
        dimensions = self._dimensions

        def search_brute_force(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from _search_top_k(sample, batch, dimensions, k, skip_own)

        ground_truth = _merge_top_k(
            self.postings.filter("home").mapInArrow(search_brute_force, _HITS_SCHEMA), k
        )
        grouped_postings = self.postings.join(F.broadcast(ground_truth), "id").groupBy(
            "query_id", "id"
        )
        neighbours = grouped_postings.agg(F.collect_list("list")).collect()
        queries_by_id = dict(
            zip(sample["id"].to_pylist(), _augment_queries(sample, dimensions))
        )

        @cache
        def recall_at(ratio: float) -> float:
            probed = {
                query_id: set(self._graph.select(query, ratio, self._home_sizes, k + 1))
                for query_id, query in queries_by_id.items()
            }
            found = [
                not probed[query_id].isdisjoint(list_ids)
                for query_id, _, list_ids in neighbours
            ]
            return sum(found) / len(found) if found else 1.0

        ratio = _DISTANCE_RATIOS[
            bisect_left(
                _DISTANCE_RATIOS, recall, hi=len(_DISTANCE_RATIOS) - 1, key=recall_at
            )
        ]
        log.info(
            "A distance ratio of %.4f gives a recall of %.3f", ratio, recall_at(ratio)
        )
        return TuningResult(ratio, recall_at(ratio))

    def search(
        self,
        queries: DataFrame,
        k: int,
        ratio: float | None = None,
        skip_own: bool = True,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, neighbour id and ``score`` for each query's top ``k``.

        ``queries`` has the same columns as the indexed table. ``skip_own`` excludes the row with
        the query's own id. Fewer than ``k`` results are returned only if the index is too small.
        Ties are broken by ascending id. If ``ratio`` is omitted, :meth:`tune` selects it.
        """
        if k < 1:
            raise ValueError("k must be positive.")
        if ratio is None:
            ratio = self.tune(queries, k, skip_own=skip_own).ratio
        probes = self._visits(
            _filter_valid_vectors(queries, *self._columns), ratio, k + 1
        )
        dimensions = self._dimensions
        hits_schema = pa.schema(
            {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
        )

        def search_tile(tile_queries: pa.Table, postings: pa.Table) -> pa.Table:
            hits = (
                _search_top_k(tile_queries, postings, dimensions, k, skip_own)
                if len(postings)
                else ()
            )
            return pa.Table.from_batches(hits, hits_schema)

        def count_buckets(df: DataFrame, axis: str) -> DataFrame:
            num_buckets = F.ceil(F.count("*") / self._settings.tile_rows)
            return df.groupBy("list").agg(num_buckets.alias(f"{axis}s"))

        # Safe to broadcast: one row per posting list, and the sample size caps the list count.
        grid = F.broadcast(
            count_buckets(self.postings, "page").join(
                count_buckets(probes, "wave"), "list"
            )
        )

        def group_by_tile(df: DataFrame, salt_axis: str, replica_axis: str):
            salt = F.pmod(F.xxhash64("id"), F.col(f"{salt_axis}s"))
            replicas = F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1))
            tiled = df.join(grid, "list").withColumns(
                {salt_axis: salt, replica_axis: replicas}
            )
            return tiled.select(*_TILE_KEY, "id", "vector").groupBy(*_TILE_KEY)

        cogrouped = group_by_tile(probes, "wave", "page").cogroup(
            group_by_tile(self.postings, "page", "wave")
        )
        ranked = _merge_top_k(cogrouped.applyInArrow(search_tile, _HITS_SCHEMA), k)
        sorted_hits = ranked.sortWithinPartitions("query_id", "rank")
        return sorted_hits.withColumnRenamed("id", self._columns[0])

    def _centroids(self, vectors: DataFrame, num_vectors: int) -> np.ndarray:
        settings = self._settings
        sample = _sample_rows(vectors, num_vectors, settings.sample_size, settings.seed)
        if not len(sample):
            return np.zeros((1, self._dimensions + 1))
        num_lists = max(min(math.isqrt(num_vectors), len(sample) // 4), 1)
        points = _augment_vectors(sample, self._dimensions, self._longest)
        centroids = fit_balanced_centroids(
            points, num_lists, np.random.default_rng(settings.seed)
        )
        # Deduplicate centroids, since a heavily duplicated vector can fill several clusters.
        return np.unique(centroids.round(12), axis=0)

    def _assigned(self, vectors: DataFrame) -> DataFrame:
        """Return one row per vector and assigned posting list. ``home`` flags the nearest list."""
        graph, settings = self._graph, self._settings
        dimensions = self._dimensions
        max_norm = self._longest

        def assign_to_lists(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cells_per_row = max(
                len(graph.centroids), 2 * settings.max_replicas * dimensions
            )
            for batch in batches:
                for chunk in row_batch_slices(len(batch), cells_per_row):
                    points = _augment_vectors(batch[chunk], dimensions, max_norm)
                    list_ids, is_assigned = graph.assign(
                        points, settings.max_replicas, settings.boundary_ratio
                    )
                    row_idx, list_rank = np.nonzero(is_assigned)
                    postings = (
                        batch[chunk]
                        .take(row_idx)
                        .append_column("list", pa.array(list_ids[is_assigned]))
                    )
                    yield postings.append_column("home", pa.array(list_rank == 0))

        vectors = vectors.select("id", "vector")
        return vectors.mapInArrow(
            assign_to_lists, f"{vectors.schema.toDDL()}, list bigint, home boolean"
        )

    def _visits(
        self, queries: DataFrame, ratio: float, min_candidates: int
    ) -> DataFrame:
        """Return one row per query and posting list to probe."""
        graph = self._graph
        list_sizes = self._home_sizes
        dimensions = self._dimensions

        @F.arrow_udf("array<bigint>")
        def select_probe_lists(vectors: pa.Array) -> pa.Array:
            query_vectors = _augment_queries(pa.table({"vector": vectors}), dimensions)
            list_ids = [
                graph.select(query, ratio, list_sizes, min_candidates)
                for query in query_vectors
            ]
            return pa.array(list_ids, pa.list_(pa.int64()))

        routed = queries.select(
            "id", "vector", select_probe_lists("vector").alias("lists")
        )
        routed = materialise(routed, "list-visits")
        return routed.select("id", "vector", F.explode("lists").alias("list"))


def _augment_vectors(
    batch: pa.Table | pa.RecordBatch, dimensions: int, max_norm: float
) -> np.ndarray:
    """Divide the vectors by ``max_norm`` and append a coordinate that gives them unit norm."""
    scaled = _to_matrix(batch, dimensions) / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
    )


def _augment_queries(queries: pa.Table, dimensions: int) -> np.ndarray:
    """L2-normalise queries and append a zero coordinate, which adds nothing to inner products."""
    return np.pad(l2_normalise(_to_matrix(queries, dimensions)), ((0, 0), (0, 1)))
