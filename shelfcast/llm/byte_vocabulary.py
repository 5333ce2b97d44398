"""A byte-level BPE vocabulary with pre-tokenisation, encoding and decoding."""

import base64
import heapq
import re
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from shelfcast.llm.batches import (
    byte_lengths,
    split_by_size,
    lengths_to_offsets,
    get_bytes_and_offsets,
)

# Contractions, then runs of letters, digits or symbols (optional leading space), then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0, the version tiktoken uses.
_NEWER_CHARACTERS = re.compile(
    r"[\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4"
    r"\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959"
    r"\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB"
    r"\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF"
    r"\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
    r"\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24"
    r"\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE"
    r"\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F]"
)

ID_LIST_TYPE = pa.list_(pa.int32())

# Pre-tokens of up to this many bytes use the vectorised merge; longer ones each use a heap.
_SHORT_BYTES = 48
_NO_RANK = 2**31 - 1


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a pre-token as ids, merging the lowest-ranked adjacent pair first (leftmost on ties).

    A heap of candidate merges keeps this fast even for a pre-token of millions of bytes.
    """
    # ``ends[i]`` is the end offset of the token starting at byte i, or 0 if none starts there.
    ends = [*range(1, len(piece) + 1), 0]
    prev_starts = [*range(-1, len(piece))]
    heap = []

    def push_candidate(start: int, stop: int) -> None:
        if 0 <= start < stop and (rank := ranks.get(piece[start:stop])) is not None:
            heapq.heappush(heap, (rank, start, stop))

    for start in range(len(piece) - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = ends[start]
        if middle and ends[middle] == stop:
            ends[start], ends[middle], prev_starts[stop] = stop, 0, start
            push_candidate(prev_starts[start], stop)
            push_candidate(start, ends[stop])
    return [ranks[piece[start:stop]] for start, stop in enumerate(ends) if stop]


class ByteVocabulary:
    """Byte tokens with their merge ranks (also used as token ids) and a pre-tokenisation pattern.

    The pattern must match every character, must not use lookbehind, and must not look ahead past
    the end of the next match.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for every single byte."
            )
        self.ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._merges = np.array(
            [
                (ranks[token[:split]] * len(self._tokens) + ranks[token[split:]], rank)
                for token, rank in ranks.items()
                for split in range(1, len(token))
                if token[:split] in ranks and token[split:] in ranks
            ]
            + [(-1, _NO_RANK)]
        )

    @classmethod
    def from_rank_file(
        cls, path: str, pattern: str = SPLIT_PATTERN
    ) -> "ByteVocabulary":
        """Load one base64 token and its rank per line. Executors do not need the file."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def pre_tokens(self, text: str) -> list[str]:
        """Split text into pre-tokens, the pieces that are encoded independently.

        Characters added after Unicode 16.0 are treated as symbols rather than letters or digits.
        """
        if text.isascii() or not _NEWER_CHARACTERS.search("".join(set(text))):
            return self._pattern.findall(text, concurrent=False)
        masked = _NEWER_CHARACTERS.sub("\N{REPLACEMENT CHARACTER}", text)
        offsets = accumulate(
            map(len, self._pattern.findall(masked, concurrent=False)), initial=0
        )
        return [text[start:stop] for start, stop in pairwise(offsets)]

    def encode(self, piece_lists: Sequence[Sequence[str]]) -> pa.ListArray:
        """Encode each list of pre-tokens as token ids, merging each distinct pre-token once."""
        list_array = pa.array(piece_lists, pa.list_(pa.string()))
        pieces = list_array.flatten().dictionary_encode()
        ids = self._merged(pieces.dictionary.cast(pa.binary())).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(list_array.offsets), ids.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it is null or has an unknown id."""
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        decoded = [pa.array([], pa.binary())]
        for batch in split_by_size(lengths):
            ids = id_lists[batch].flatten()
            in_range = pc.and_(
                pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))
            )
            tokens = self._tokens.take(pc.if_else(in_range, ids, None))
            offsets = pa.array(lengths_to_offsets(lengths[batch]), pa.int32())
            token_lists = pa.ListArray.from_arrays(
                offsets, tokens, mask=id_lists[batch].is_null()
            )
            decoded.append(pc.binary_join(token_lists, b""))
        return pa.concat_arrays(decoded)

    def _merged(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        token_ids = pc.index_in(pieces, self._tokens)
        is_token = np.asarray(token_ids.is_valid())
        is_short = byte_lengths(pieces) <= _SHORT_BYTES
        short = ~is_token & is_short
        long = ~is_token & ~is_short
        encoded_groups = [
            pa.ListArray.from_arrays(
                np.arange(is_token.sum() + 1), token_ids.drop_null()
            ),
            self._merge_side_by_side(pieces.filter(short)),
            pa.array(
                [merge_bytes(p, self.ranks) for p in pieces.filter(long).tolist()],
                ID_LIST_TYPE,
            ),
        ]
        order = np.concatenate(
            [np.flatnonzero(mask) for mask in (is_token, short, long)]
        )
        return pa.concat_arrays(encoded_groups).take(np.argsort(order))

    def _merge_side_by_side(self, pieces: pa.Array) -> pa.ListArray:
        """Run a vectorised :func:`merge_bytes`, with one merge per active piece per iteration."""
        data, offsets = get_bytes_and_offsets(pieces)
        ids = self._byte_ids[data]
        sizes = np.diff(offsets)
        # Merge rank of each token paired with the next one.
        ranks = self._rank_of_pairs(ids, np.roll(ids, -1))
        ranks[offsets[1:] - 1] = _NO_RANK
        active = np.arange(len(ids))
        while len(sizes):
            keys = ranks[active] << 32 | np.arange(len(active))
            min_keys = np.minimum.reduceat(keys, lengths_to_offsets(sizes)[:-1])
            can_merge = min_keys >> 32 < _NO_RANK
            pos = min_keys[can_merge] & 0xFFFFFFFF
            ends = np.cumsum(sizes)[can_merge]
            merged = active[pos]
            ids[merged], ids[active[pos + 1]] = ranks[merged], -1
            ranks[merged] = _NO_RANK
            with_next = pos[pos + 2 < ends]
            with_prev = pos[pos > ends - sizes[can_merge]]
            for left, right in ((with_next, with_next + 2), (with_prev - 1, with_prev)):
                ranks[active[left]] = self._rank_of_pairs(
                    ids[active[left]], ids[active[right]]
                )
            active = active[np.repeat(can_merge, sizes) & (ids[active] >= 0)]
            sizes = sizes[can_merge] - 1
        valid = ids >= 0
        return pa.ListArray.from_arrays(
            lengths_to_offsets(valid)[offsets], ids[valid].astype(np.int32)
        )

    def _rank_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges[
            self._pairs.get_indexer(left * len(self._tokens) + right), 1
        ]

    @cached_property
    def _pairs(self) -> pd.Index:
        return pd.Index(self._merges[:, 0].copy())
