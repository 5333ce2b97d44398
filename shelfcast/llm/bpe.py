"""Byte-level BPE encoding in overlapping chunks, and decoding.

A text is split into slightly overlapping chunks, which are pre-tokenised in parallel. A chunk may
start in the middle of a pre-token, so its first pre-tokens may be wrong. However, the regex has no
lookbehind, so adjacent chunks agree from their first shared pre-token boundary onwards. The chunks
are merged at that boundary, giving exactly the same ids as encoding the whole text at once.

A single-chunk text needs no merging and is encoded in its input partition, without a shuffle.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    SLICE_BYTES,
    arrow_schema,
    rows_to_batches,
    batches_to_rows,
    rebatch_by_text_size,
)
from shelfcast.llm.byte_vocabulary import ByteVocabulary
from shelfcast.llm.frames import column

# This many trailing pre-tokens of a truncated text may differ from those of the full text.
_UNSTABLE_TAIL_PIECES = 2

# Larger slices contain a higher proportion of repeated pre-tokens.
_SLICE_BYTES = 2 * SLICE_BYTES


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunks start every ``chars`` characters and overlap the next by ``overlap`` characters."""

    chars: int = 32_768
    overlap: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.overlap <= self.chars:
            raise ValueError("The overlap must be positive and no longer than a chunk.")

    def cut(self, text: str) -> list[str]:
        """Split text into chunks. The last is longer than the overlap unless it is the only one."""
        starts = range(0, max(len(text) - self.overlap, 1), self.chars)
        return [text[start : start + self.chars + self.overlap] for start in starts]


DEFAULT_CHUNKING_CONFIG = ChunkingConfig()


def _stable_boundaries(pieces: Sequence[str], start: int) -> Iterator[int]:
    return accumulate(map(len, pieces[:-_UNSTABLE_TAIL_PIECES]), initial=start)


def _pre_tokenise(
    vocabulary: ByteVocabulary, chunk: str, overlap_start: int | None
) -> tuple[list[str], list[str] | None]:
    """Return the pre-tokens of this chunk and of the next, up to their first shared boundary."""
    pieces = vocabulary.pre_tokens(chunk)
    if overlap_start is None:
        return pieces, []
    index_by_offset = {
        offset: index for index, offset in enumerate(_stable_boundaries(pieces, 0))
    }
    next_pieces = vocabulary.pre_tokens(chunk[overlap_start:])
    for index, offset in enumerate(_stable_boundaries(next_pieces, overlap_start)):
        if offset in index_by_offset:
            return pieces[: index_by_offset[offset]], next_pieces[:index]
    return vocabulary.pre_tokens(chunk[:overlap_start]), None


def encode_chunks(
    vocabulary: ByteVocabulary,
    chunks: Sequence[str],
    overlap_starts: Sequence[int | None],
) -> tuple[pa.ListArray, pa.Array]:
    """Return each chunk's ids up to its merge boundary, and how many ids to skip in the next chunk.

    ``overlap_starts`` holds the offset in each chunk where the next one starts, or None for a
    text's last chunk. If two chunks share no boundary within their overlap, the ids stop at that
    offset and the skip count is null.
    """
    chunk_pieces, skipped_pieces = zip(
        *(_pre_tokenise(vocabulary, *pair) for pair in zip(chunks, overlap_starts))
    )
    skip_counts = pc.list_value_length(
        vocabulary.encode([pieces or [] for pieces in skipped_pieces])
    )
    return vocabulary.encode(chunk_pieces), pc.if_else(
        [pieces is not None for pieces in skipped_pieces], skip_counts, None
    )


def merge_chunk_ids(
    vocabulary: ByteVocabulary, id_lists: pa.ListArray, skip_counts: pa.Array
) -> pa.Array:
    """Merge the ordered results of :func:`encode_chunks` into the token ids of one text.

    If a pre-token extends past an overlap, the ids decode to the right text but have incorrect
    token boundaries. In that case the text is re-encoded without chunking.
    """
    starts = [0, *skip_counts.fill_null(0).to_pylist()]
    ids = pa.concat_arrays(
        [chunk_ids.values[start:] for chunk_ids, start in zip(id_lists, starts)]
    )
    if not skip_counts.null_count:
        return ids
    text = vocabulary.decode(_to_single_list_array(ids))[0].as_py().decode()
    return vocabulary.encode([vocabulary.pre_tokens(text)]).flatten()


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _map_to_ids(
    df: DataFrame,
    to_ids: Callable,
    ddl: str,
    vocabulary: ByteVocabulary,
    round_trip: bool,
) -> DataFrame:
    """Apply ``to_ids`` to all batches. ``round_trip`` decodes in the same worker to save memory."""

    def with_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in to_ids(batches):
            texts = vocabulary.decode(batch["token_ids"])
            digests = [hashlib.sha256(text.as_py()).hexdigest() for text in texts]
            yield batch.append_column("decoded_sha256", pa.array(digests, pa.string()))

    if round_trip:
        return df.mapInArrow(with_digests, f"{ddl}, decoded_sha256 string")
    return df.mapInArrow(to_ids, ddl)


def _encode(
    chunks: DataFrame, vocabulary: ByteVocabulary, round_trip: bool = False
) -> DataFrame:
    """Encode each chunk, replacing ``text`` and ``seam`` with ``token_ids`` and ``skip``."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            texts = batch["text"].to_pylist()
            overlap_starts = batch["seam"].to_pylist()
            ids, skip_counts = encode_chunks(vocabulary, texts, overlap_starts)
            keys = batch.drop_columns(["text", "seam"])
            yield keys.append_column("token_ids", ids).append_column(
                "skip", skip_counts
            )

    keys_ddl = chunks.drop("text", "seam").schema.toNullable().toDDL()
    ddl = f"{keys_ddl}, token_ids array<int>, skip int"
    return _map_to_ids(chunks, encode, ddl, vocabulary, round_trip)


def _distribute_chunks(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Chunk long texts and shuffle the chunks across tasks, collapsing duplicates into a count."""
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    ddl = f"{texts.schema.toNullable().toDDL()}, number int, seam int"
    schema = arrow_schema(ddl)

    def split_row(row: dict) -> Iterator[dict]:
        chunks = chunking.cut(row["text"])
        for chunk_number, chunk in enumerate(chunks, 1):
            overlap_start = chunking.chars if chunk_number < len(chunks) else None
            yield row | {"text": chunk, "number": chunk_number, "seam": overlap_start}

    def split_into_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for row in batches_to_rows(batches) for chunk in split_row(row))
        return rows_to_batches(chunks, schema, "text")

    chunks = texts.mapInArrow(split_into_chunks, ddl)
    return chunks.groupBy(*chunks.columns).agg(F.count("*").cast("int").alias("copies"))


def _merge_encoded_chunks(
    chunks: DataFrame, vocabulary: ByteVocabulary, round_trip: bool
) -> DataFrame:
    def merge_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, row_chunks in enumerate(batch["chunks"]):
                _, id_lists, skip_counts = row_chunks.values.flatten()
                ids = _to_single_list_array(
                    merge_chunk_ids(vocabulary, id_lists, skip_counts)
                )
                yield batch.slice(index, 1).select(["id", "copies"]).append_column(
                    "token_ids", ids
                )

    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("number", "token_ids", "skip"))
    )
    texts = chunks.groupBy("id", "text_hash", "copies").agg(
        sorted_chunks.alias("chunks")
    )
    ddl = chunks.select("id", "copies", "token_ids").schema.toDDL()
    merged = _map_to_ids(texts, merge_chunks, ddl, vocabulary, round_trip)
    return merged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def encode_texts(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    chunking: ChunkingConfig = DEFAULT_CHUNKING_CONFIG,
    id_column: str = "doc_id",
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Encode each row's full text and return its id and ``token_ids``.

    ``chunking`` affects only performance. No special tokens are added. A null or empty text has no
    token ids. Duplicate rows and rows with a null or non-unique id each get their own result. Only
    the id and text columns are read, and empty input gives an empty result. ``round_trip`` also
    decodes each row's ids, and adds the digest of those bytes as ``decoded_sha256``.
    """
    texts = docs.select(column(id_column), F.coalesce(column(text_column), F.lit("")))
    texts = texts.toDF("id", "text")
    is_single_chunk = F.octet_length("text") <= chunking.chars + chunking.overlap
    short_texts = texts.filter(is_single_chunk).withColumn(
        "seam", F.lit(None).cast("int")
    )
    encoded_short = _encode(short_texts, vocabulary, round_trip)
    encoded_chunks = _encode(
        _distribute_chunks(texts.filter(~is_single_chunk), chunking), vocabulary
    )
    output_cols = [F.col("id").alias(id_column), "token_ids"]
    if round_trip:
        output_cols.append("decoded_sha256")
    return encoded_short.select(output_cols).union(
        _merge_encoded_chunks(encoded_chunks, vocabulary, round_trip).select(
            output_cols
        )
    )


def decode_token_ids(token_ids: Column, vocabulary: ByteVocabulary) -> Column:
    """Decode token ids to raw bytes, or null if the list is null or any id is null or unknown.

    Tokens may end mid-character, so valid UTF-8 is guaranteed only for the ids of a complete text.
    """

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return decode_ids(token_ids)
