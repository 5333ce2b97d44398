"""Count document tokens under a unigram vocabulary, without materialising the tokens.

A unigram tokenizer segments each pre-token into the pieces with the highest total log probability;
see Kudo, "Subword Regularization" (2018). The best total for a prefix, its Viterbi forward score,
doesn't depend on what follows. Each task therefore inserts the distinct pre-tokens of a batch into
a trie and computes the score and token count once per node. A document's count is the sum of the
counts at its pre-tokens' terminal nodes. No shuffle is needed.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    SLICE_BYTES,
    byte_lengths,
    split_by_size,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from shelfcast.llm.frames import column

# Represents the space before a word in vocabulary pieces.
WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"

# Bytes of text per trie. A task uses roughly 30 times this much memory.
TRIE_BYTES = 4 * SLICE_BYTES

# Scores are quantised to steps of about 1e-6 so that sums and ties are exact.
_SCORE_RESOLUTION = 2.0**-20

# An unknown character scores this much below the rarest piece.
_UNKNOWN_PENALTY = 10
_NUM_CODE_POINTS = 0x110000

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


@dataclass(frozen=True)
class UnigramVocabulary:
    """Subword pieces and their log probabilities.

    An out-of-vocabulary character counts as one token per UTF-8 byte with ``byte_fallback``, and as
    a single token otherwise.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the vocabulary from a SentencePiece model. The file is only needed on the driver.

        Unigram models store log probabilities. BPE models store only integer ranks, which are
        converted to probabilities using Zipf's law, so counts approximate those of the BPE model.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            harmonic = sum(1 / rank for rank in range(1, len(ranked) + 1))
            scores = {
                piece: -math.log(rank * harmonic)
                for rank, piece in enumerate(ranked, 1)
            }
        return cls(scores, byte_fallback=any(map(model.is_byte, range(len(model)))))


class Trie(NamedTuple):
    """An array-backed trie of pre-tokens, with nodes numbered in level order. Node 0 is the root.

    Nodes at depth ``n`` range from ``levels[n - 1]`` (inclusive) to ``levels[n]`` (exclusive).
    """

    parents: np.ndarray
    characters: np.ndarray
    levels: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of(cls, pre_tokens: pa.Array) -> "Trie":
        """Build a trie from distinct, non-empty strings. ``terminals`` holds each one's last node.

        In sorted order, a string only adds nodes after its common prefix with the previous string.
        """
        order = pc.sort_indices(pre_tokens).to_numpy()
        texts = pre_tokens.take(order)
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        code_points = np.frombuffer(
            str(get_bytes_and_offsets(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(lengths)[:-1]
        prev_lengths = np.append(0, lengths[:-1])

        text_idx = np.repeat(np.arange(len(texts)), lengths)
        position = np.arange(len(code_points))
        depth = position - offsets[text_idx]
        lookback = prev_lengths[text_idx]
        is_mismatch = (depth >= lookback) | (
            code_points != code_points[position - lookback]
        )
        common_prefix_lengths = np.minimum.reduceat(
            np.where(is_mismatch, depth, len(code_points)), offsets
        )
        new_node_positions = np.flatnonzero(depth >= common_prefix_lengths[text_idx])

        # A prefix maps to the latest node created at its depth, by this string or an earlier one.
        keys = np.sort(
            depth[new_node_positions] * len(texts) + text_idx[new_node_positions]
        )
        depth, text_idx = np.divmod(keys, len(texts))
        terminals = np.empty(len(texts), np.int64)
        is_terminal = depth == lengths[text_idx] - 1
        terminals[order[text_idx[is_terminal]]] = np.flatnonzero(is_terminal) + 1
        return cls(
            parents=np.append(
                0, np.searchsorted(keys, keys - len(texts), side="right")
            ),
            characters=np.append(0, code_points[offsets[text_idx] + depth]),
            levels=lengths_to_offsets(np.bincount(depth)) + 1,
            terminals=terminals,
        )


class TokenCounter:
    """A token counter that indexes pieces by suffix to find all those ending at a trie node.

    A segmentation's cost is a complex number, with the negated score as the real part and the token
    count as the imaginary part. The lexicographic minimum is the highest-scoring segmentation, with
    ties broken by fewest tokens.
    """

    def __init__(self, vocabulary: UnigramVocabulary):
        scores = {
            piece: round(score / _SCORE_RESOLUTION) * _SCORE_RESOLUTION
            for piece, score in vocabulary.scores.items()
        }
        suffixes = sorted(
            {piece[start:] for piece in scores for start in range(len(piece))}
        )
        suffix_to_id = {"": -1} | {suffix: i for i, suffix in enumerate(suffixes)}
        # Maps (suffix id, preceding character) to the id of the extended suffix.
        self._longer = pd.Index(
            [
                suffix_to_id[suffix[1:]] * _NUM_CODE_POINTS + ord(suffix[0])
                for suffix in suffixes
            ]
        )
        self._costs = np.array(
            [-scores.get(suffix, -math.inf) for suffix in suffixes] + [math.inf]
        )
        self._unknown_cost = _UNKNOWN_PENALTY - min(scores.values(), default=0)
        self._byte_fallback = vocabulary.byte_fallback

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. ``texts`` must have at least one element."""
        word_lists = pc.split_pattern(texts.fill_null("").cast(pa.string()), " ")
        words = word_lists.flatten().dictionary_encode()
        trie = Trie.of(pc.binary_join_element_wise(WORD_START, words.dictionary, ""))
        terminal_counts = self.forward(trie).imag[trie.terminals].astype(np.int64)
        cumulative_counts = lengths_to_offsets(
            terminal_counts[words.indices.to_numpy()]
        )
        return np.diff(cumulative_counts[word_lists.offsets.to_numpy()]) * (
            byte_lengths(texts) > 0
        )

    def forward(self, trie: Trie) -> np.ndarray:
        """Run the Viterbi forward pass level by level, returning each prefix's minimum cost."""
        end_nodes, start_nodes, costs = map(
            np.concatenate, zip(*self._last_pieces(trie))
        )
        order = np.argsort(end_nodes, kind="stable")
        start_nodes = start_nodes[order]
        costs = costs[order]
        offsets = lengths_to_offsets(np.bincount(end_nodes))
        best_costs = np.zeros(len(trie.parents), complex)
        for low, high in pairwise(trie.levels.tolist()):
            edges = slice(offsets[low], offsets[high])
            path_costs = best_costs[start_nodes[edges]] + costs[edges]
            best_costs[low:high] = np.minimum.reduceat(
                path_costs, offsets[low:high] - edges.start
            )
        return best_costs

    def _last_pieces(
        self, trie: Trie
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the end nodes, start nodes and costs of the matching pieces of each length."""
        end_nodes = start_nodes = np.arange(1, len(trie.parents))
        suffix_ids = np.full(len(end_nodes), -1)
        while len(end_nodes):
            suffix_ids = self._longer.get_indexer(
                suffix_ids * _NUM_CODE_POINTS + trie.characters[start_nodes]
            )
            costs = self._costs[suffix_ids]
            token_counts = np.ones(len(end_nodes))
            is_unknown = np.isinf(costs) & (start_nodes == end_nodes)
            costs[is_unknown] = self._unknown_cost
            if self._byte_fallback:
                token_counts[is_unknown] += np.digitize(
                    trie.characters[end_nodes[is_unknown]], _UTF8_LENGTH_THRESHOLDS
                )
            start_nodes = trie.parents[start_nodes]
            is_piece = np.isfinite(costs)
            yield end_nodes[is_piece], start_nodes[is_piece], costs[
                is_piece
            ] + 1j * token_counts[is_piece]
            can_extend = (suffix_ids >= 0) & (start_nodes > 0)
            end_nodes = end_nodes[can_extend]
            start_nodes = start_nodes[can_extend]
            suffix_ids = suffix_ids[can_extend]


def count_tokens(
    docs: DataFrame,
    vocabulary: UnigramVocabulary,
    text_column: str = "text",
    count_column: str = "n_tokens",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Add the token count of each full text as ``count_column``, replacing it if it exists.

    Pre-tokens begin at the start of the text and at each space, and have no length limit. Ties
    between segmentations are broken by fewest tokens. Null or empty text has 0 tokens. Each row is
    counted independently, including duplicates, and empty input gives an empty result.
    ``trie_bytes`` affects only performance.
    """
    counter = TokenCounter(vocabulary)

    @F.arrow_udf("bigint")
    def token_count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for chunk in split_by_size(byte_lengths(texts), trie_bytes):
            counts[chunk] = counter.count(texts[chunk])
        return pa.array(counts)

    return docs.withColumn(count_column, token_count(column(text_column)))
