"""Test the MinHash join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm.jaccard_join import JaccardJoin, SimilarityConfig
from shelfcast.llm.minhash import (
    Banding,
    label_components,
    ngram_sets,
    jaccard_similarities,
)
from tests.llm.support import DOCUMENT_SCHEMA, make_documents, words
from tests.support import frame, collect_sorted_rows


def get_shingles(text: str | None) -> set:
    tokens = (text or "").lower().encode().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}


def brute_force_similar_pairs(texts: list) -> dict:
    shingles = [get_shingles(text) for text in texts]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a] & shingles[b]
    ]
    jaccard = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in pairs
    }
    return {pair: score for pair, score in jaccard.items() if score >= 0.8}


def brute_force_clusters(texts: list) -> list[tuple]:
    edges, roots = brute_force_similar_pairs(texts), list(range(len(texts)))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return [
        (id_, roots[id_], sum(id_ in edge for edge in edges))
        for id_ in range(len(texts))
    ]


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(1)
    base = words(120, 1)
    window_source = words(160, 2)
    passage = words(60, 3)
    long_doc = words(30_000, 4)

    def make_near_duplicate(variant: int) -> list[str]:
        positions = rng.sample(range(len(base)), rng.randint(1, 4))
        return [
            f"edit{variant}" if i in positions else word for i, word in enumerate(base)
        ]

    token_lists = [
        *(make_near_duplicate(i) for i in range(60)),
        *[base] * 30,
        *(window_source[start : start + 100] for start in range(0, 60, 8)),
        *(passage + words(40, 100 + i) for i in range(30)),
        # One pair exactly at the similarity threshold and one just below it.
        *(words(54, 5), words(44, 5), words(54, 6), words(43, 6)),
        # One variant differs only in its prefix; the other shares only its prefix.
        *(long_doc, ["other", *long_doc[50:]], long_doc[:20_000] + words(10_000, 7)),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two words more",
        "ÉTÉ",
        "été",
    ]
    corpus = [" ".join(tokens) for tokens in token_lists] + edge_cases
    rng.shuffle(corpus)
    return corpus


def test_clusters_edge_counts_and_pairs_match_brute_force(spark, texts):
    join = JaccardJoin(make_documents(spark, texts))
    assert collect_sorted_rows(join.classes()) == brute_force_clusters(texts)
    representatives = {
        representative for _, representative in collect_sorted_rows(join.membership())
    }
    pairs = [
        (a, b, score)
        for (a, b), score in brute_force_similar_pairs(texts).items()
        if {a, b} <= representatives
    ]
    assert collect_sorted_rows(join.pairs()) == pairs


def test_group_split_across_tiles_counts_each_edge_once(spark, texts, no_broadcasts):
    join = JaccardJoin(
        make_documents(spark, texts),
        SimilarityConfig(block_documents=7, block_ngrams=20_000),
    )
    expected = brute_force_clusters(texts)
    assert collect_sorted_rows(join.classes()) == expected
    assert collect_sorted_rows(join.deduplicated(), "doc_id") == sorted(
        {(root,) for _, root, _ in expected}
    )


def test_deduplicating_large_cluster_limits_replication_across_tiles(
    spark, monkeypatch
):
    base = " ".join(words(100, 1))
    docs_df = make_documents(spark, [f"{base} {i}" for i in range(3000)])
    row_counts = []
    original_tiles = JaccardJoin._tiles

    def tiles_spy(join, routes):
        row_counts.append(original_tiles(join, routes).count())
        return original_tiles(join, routes)

    monkeypatch.setattr(JaccardJoin, "_tiles", tiles_spy)
    deduplicated_df = JaccardJoin(
        docs_df, SimilarityConfig(block_documents=100)
    ).deduplicated()
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,)]
    assert sum(row_counts) < 3 * 3000


def test_deduplication_preserves_columns_and_removes_duplicate_rows(spark):
    text = " ".join(words(50, 1))
    other_text = " ".join(words(50, 2))
    rows = [
        (5, text),
        (-3, text + " end"),
        (7, other_text),
        (7, other_text),
        (None, text),
        (9, None),
    ]
    extra_cols = {
        name: F.lit(name) for name in ("id", "class_id", "listed", "salt", "a.b")
    }
    docs_df = frame(spark, DOCUMENT_SCHEMA, rows).withColumns(extra_cols)
    deduplicated_df = JaccardJoin(docs_df).deduplicated()
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "id") == [
        (id_, "id") for id_ in (None, -3, 7, 9)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin(make_documents(spark, [])).classes().collect() == []


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert SimilarityConfig().banding == Banding(bands=31, rows=6)
    assert Banding(31, 6).recall_at(0.8) >= 0.9999 > Banding(30, 6).recall_at(0.8)
    assert Banding(192 // 7, 7).recall_at(0.8) < 0.9999
    with pytest.raises(ValueError, match="cannot give"):
        Banding.for_recall(0.1, 0.999, max_hashes=8)


def test_band_collision_rate_matches_theoretical_probability():
    ngrams = np.random.default_rng(0).integers(2**64, size=(2000, 100), dtype=np.uint64)
    left, right = (
        Banding(31, 6).buckets(list(subset), 1)
        for subset in (ngrams[:, :90], ngrams[:, 10:])
    )
    assert (left == right).mean() == pytest.approx(0.8**6, abs=0.01)
    assert (left == right).any(axis=1).mean() >= 0.999


@settings(deadline=None)
@given(
    st.lists(st.text("ab \n", max_size=60).filter(str.strip), min_size=1, max_size=6)
)
def test_similarities_are_exact(texts):
    indices = np.arange(len(texts))
    shingles = [get_shingles(text) for text in texts]
    expected = [[len(a & b) / len(a | b) for b in shingles] for a in shingles]
    assert (
        jaccard_similarities(ngram_sets(pa.array(texts), 5), indices, indices).tolist()
        == expected
    )


def test_components_are_labelled_with_minimum_node_id():
    roots = label_components(7, np.array([5, 3, 4, 6]), np.array([3, 4, 1, 2]))
    assert roots.tolist() == [0, 1, 2, 1, 1, 1, 2]
