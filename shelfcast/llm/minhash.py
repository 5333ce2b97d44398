"""Executor-side helpers for the Jaccard join: n-gram sets, MinHash bands and exact similarities."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.batches import lengths_to_offsets

# 2**64 divided by the golden ratio, an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of shared n-grams processed per matrix multiplication.
_MATRIX_COLUMNS = 2048


def _combine_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each running hash in ``state`` with the corresponding value."""
    state = (state + values) * _HASH_MULTIPLIER
    return state ^ (state >> np.uint64(29))


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's distinct lower-cased word n-grams as sorted 64-bit hashes.

    A text with fewer than ``n`` words yields a single n-gram of all its words. A text with no words
    yields an empty set.
    """
    tokens = pc.ascii_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_idx = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that n-grams don't cross text boundaries.
    word_counts = np.bincount(text_idx, minlength=len(texts))
    starts = lengths_to_offsets(word_counts + n - 1)
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[np.arange(len(text_idx)) + text_idx * (n - 1)] = word_hashes[
        words.indices.to_numpy()
    ]
    ngrams = np.zeros(starts[-1], np.uint64)
    for shift in range(n):
        ngrams = _combine_hashes(ngrams, padded[shift : shift + len(ngrams)])

    sets = []
    for start, count in zip(starts.tolist(), word_counts.tolist()):
        hashes = np.sort(ngrams[start : start + max(count - n + 1, min(count, 1))])
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


@dataclass(frozen=True)
class Banding:
    """LSH scheme of ``bands`` bands of ``rows`` MinHashes. Sets sharing a band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall_at(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at {threshold}."
        )

    def recall_at(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, sets: Sequence[np.ndarray], seed: int) -> np.ndarray:
        """Return one bucket hash per set and band, salted per band. Sets must be non-empty."""
        values = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
        starts = lengths_to_offsets([len(ngrams) for ngrams in sets])[:-1]
        rng = np.random.default_rng(seed)
        multipliers = (
            rng.integers(2**32, size=(self.rows, self.bands), dtype=np.uint32) | 1
        )
        band_hashes = rng.integers(2**64, size=(self.bands, 1), dtype=np.uint64)
        permuted = np.empty_like(values)
        for row in multipliers:
            minhashes = [
                np.minimum.reduceat(np.multiply(values, multiplier, permuted), starts)
                for multiplier in row
            ]
            band_hashes = _combine_hashes(band_hashes, np.array(minhashes, np.uint64))
        return np.ascontiguousarray(band_hashes.T).view(np.int64)


def jaccard_similarities(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the Jaccard similarity matrix between the sets indexed by ``left`` and ``right``.

    Intersection sizes are computed by multiplying binary incidence matrices, restricted to the
    n-grams that occur in more than one set.
    """
    sizes = np.array([len(ngrams) for ngrams in sets])
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams)
    ngrams, set_idx = ngrams[order], np.repeat(np.arange(len(sets)), sizes)[order]
    is_repeat = np.append(False, ngrams[1:] == ngrams[:-1])
    is_shared = is_repeat | np.append(is_repeat[1:], False)
    set_idx = set_idx[is_shared]
    ngram_idx = np.cumsum(~is_repeat[is_shared]) - 1

    intersections = np.zeros((len(left), len(right)))
    chunk_starts = np.flatnonzero(np.diff(ngram_idx // _MATRIX_COLUMNS, prepend=-1))
    for start, stop in pairwise([*chunk_starts, len(ngram_idx)]):
        columns = ngram_idx[start:stop] % _MATRIX_COLUMNS
        incidence = np.zeros((len(sets), columns[-1] + 1), np.float32)
        incidence[set_idx[start:stop], columns] = 1
        intersections += incidence[left] @ incidence[right].T
    jaccard = intersections / (sizes[left, None] + sizes[right] - intersections)
    return np.where(left[:, None] == right, 1.0, jaccard)


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with its connected component's minimum node, given edges ``src``-``dst``."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root
