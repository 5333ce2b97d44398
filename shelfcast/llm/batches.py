"""Utilities for processing Arrow batches in size-bounded slices within tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text processed at a time, since intermediate arrays are many times the input size.
SLICE_BYTES = 2**20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already configures a size.

    Spark and each Python worker hold several copies of a batch, which can be 64 MB by default.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 4 * SLICE_BYTES)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to the Arrow schema for a task's output."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def split_by_size(lengths: np.ndarray, target_size: int = SLICE_BYTES) -> list[slice]:
    """Split rows into slices of total length about ``target_size``, plus at most one long row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // target_size, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(lengths)])
    ]


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``target_size`` bytes in its ``text`` column."""
    for batch in batches:
        for row_slice in split_by_size(byte_lengths(batch["text"]), target_size):
            yield batch[row_slice]


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting a small slice at a time to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, *large_columns: str
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into batches, flushing once ``large_columns`` total about ``SLICE_BYTES``."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += 100 + sum(len(row.get(name) or "") for name in large_columns)
        if buffer_size >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the value offsets."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
