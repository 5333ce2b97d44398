"""Test the predefined corpus jobs on the sample tables."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import queries, queries_sql
from tests.support import assert_same_table, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def documents(sample_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize(
    "name",
    [
        "similar_documents",
        "archive_round_trip",
        "exact_duplicates",
        "without_boilerplate",
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    expected = run_sql(sample_dir, getattr(queries_sql, name.upper()))
    assert_same_table(getattr(queries, name)(spark, sample_dir), expected)


def test_source_mix_meets_per_source_targets(spark, sample_dir, documents):
    mix_pdf = queries.source_mix(spark, sample_dir).toPandas().set_index("doc_id")
    word_counts = {
        id_: len(row["text"].encode().split()) for id_, row in documents.items()
    }
    assert mix_pdf["size"].to_dict() == word_counts
    sources_pdf = mix_pdf.groupby("source").agg({"target": "first", "taken": "sum"})
    assert sources_pdf["target"].sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (sources_pdf["target"] - sources_pdf["taken"]).abs().max() <= 0.5
    assert (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()


def test_nearest_vectors_recall_is_at_least_90_percent(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    matrix = np.array(table["embedding"].to_pylist())
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    query_indices = np.flatnonzero(ids % 20 == 0)
    expected = {
        (ids[query], id_)
        for query in query_indices
        for id_ in ids[np.argsort(-scores[query])[:20]]
    }
    actual = collect_sorted_rows(
        queries.nearest_vectors(spark, sample_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_held_out_language_accuracy_is_at_least_95_percent(
    spark, sample_dir, documents
):
    rows = queries.document_languages(spark, sample_dir).collect()
    held_out = {id_: zlib.crc32(str(id_).encode()) % 3 == 1 for id_ in documents}
    assert {row.doc_id: row.held_out for row in rows} == held_out
    is_correct = [
        row.lang_pred == documents[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert np.mean(is_correct) >= 0.95


def test_token_digests_match_reference_tokenizer(spark, sample_dir, documents):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    expected = []
    for id_, row in sorted(documents.items()):
        token_ids = np.array(
            tokenizer.encode(row["text"], add_special_tokens=False).ids, "<u4"
        )
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (token_ids, row["text"].encode())
        ]
        expected.append((id_, len(token_ids), *digests))
    assert collect_sorted_rows(queries.token_round_trip(spark, sample_dir)) == expected


def test_token_counts_are_between_word_and_byte_counts(spark, sample_dir, documents):
    counts = dict(collect_sorted_rows(queries.document_token_counts(spark, sample_dir)))
    assert counts.keys() == documents.keys()
    for id_, row in documents.items():
        assert len(row["text"].split()) <= counts[id_] <= len(row["text"].encode())
