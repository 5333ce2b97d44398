"""Test that trie-based token counts match brute-force segmentation of each pre-token."""

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm.queries import PIECE_FILE, tokenizer_file
from shelfcast.llm.token_counts import (
    TokenCounter,
    Trie,
    UnigramVocabulary,
    count_tokens,
)
from tests.llm.support import DOCUMENT_SCHEMA, make_documents
from tests.support import frame, get_physical_plan, collect_sorted_rows

# Greedy longest-match tokenization would split 'abcd' into three tokens instead of two.
SMALL_VOCABULARY = UnigramVocabulary(
    {"▁": -3, "▁a": -2, "▁ab": -2, "bcd": -2, "c": -3, "d": -3, "dd": -3}
)


def enumerate_segmentations(text: str, vocabulary: UnigramVocabulary):
    """Yield the cost and token count of every possible segmentation of a pre-token."""
    if not text:
        yield 0, 0
        return
    scores = vocabulary.scores
    prefix_matches = [
        (len(piece), -scores[piece], 1) for piece in scores if text.startswith(piece)
    ]
    if text[0] not in scores:
        token_count = len(text[0].encode()) if vocabulary.byte_fallback else 1
        prefix_matches.append((1, 10 - min(scores.values(), default=0), token_count))
    for length, cost, token_count in prefix_matches:
        for suffix_cost, suffix_token_count in enumerate_segmentations(
            text[length:], vocabulary
        ):
            yield cost + suffix_cost, token_count + suffix_token_count


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("▁abé", min_size=1, max_size=3), st.integers(-6, -1), max_size=25
    ),
    st.lists(st.text("ab é🙂", max_size=12), min_size=1, max_size=6),
    st.booleans(),
)
def test_counts_match_brute_force(scores, texts, byte_fallback):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    expected = [
        (
            sum(
                min(enumerate_segmentations("▁" + word, vocabulary))[1]
                for word in text.split(" ")
            )
            if text
            else 0
        )
        for text in texts
    ]
    assert TokenCounter(vocabulary).count(pa.array(texts)).tolist() == expected


def test_trie_has_one_node_per_distinct_prefix():
    texts = ["shelves", "shop", "shelf", "she", "up"]
    trie = Trie.of(pa.array(texts))

    def get_prefix(node: int) -> str:
        return (
            get_prefix(trie.parents[node]) + chr(trie.characters[node]) if node else ""
        )

    assert [get_prefix(node) for node in trie.terminals] == texts
    assert len(trie.parents) == len({text[:end] for text in texts for end in range(8)})


@pytest.mark.parametrize("trie_bytes", [4, 10**6])
def test_count_tokens_handles_edge_cases_without_shuffle(spark, trie_bytes):
    rows = [
        (None, "abcd", 2),
        (1, None, 0),
        (2, "", 0),
        (3, "ab  é", 5),
        (3, "ab  é", 5),
    ]
    rows += [(4, "d" * 40_000, 20_001), (5, "abcd " * 100_000, 200_001)]
    docs_df = frame(spark, DOCUMENT_SCHEMA, [row[:2] for row in rows]).withColumn(
        "n_tokens", F.lit("old")
    )
    counts_df = count_tokens(
        docs_df.coalesce(1), SMALL_VOCABULARY, trie_bytes=trie_bytes
    )
    assert collect_sorted_rows(counts_df) == rows
    assert "Exchange" not in get_physical_plan(counts_df)


def test_counts_approximate_source_sentencepiece_model():
    path = tokenizer_file(PIECE_FILE)
    text = "The store ordered 120 crates of apples.\nÜbermorgen kommt die nächste Lieferung 🙂"
    expected_count = len(
        sentencepiece.SentencePieceProcessor(model_file=path).encode(text)
    )
    counter = TokenCounter(UnigramVocabulary.from_sentencepiece(path))
    assert counter.count(pa.array([text]))[0] == pytest.approx(expected_count, rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(make_documents(spark, []), SMALL_VOCABULARY).collect() == []
