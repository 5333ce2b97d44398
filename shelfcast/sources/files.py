"""Helpers for paths and small metadata files on any Hadoop-compatible file system."""

import hashlib
import json
import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Marker files, metadata, checksums and staging directories that writers create with their output.
_METADATA_FILE_PATTERN = r"_.*|\..*\.crc|\.spark-staging-.*"

_GLOB_CHARACTER = r"[\\*?\[\]{}]"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as required by the catalog."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists, or raise ``FileNotFoundError`` describing what is missing."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Cannot find {description} at {path}.")
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint(spark: SparkSession, uris: Sequence[str]) -> str:
    """Return a digest of the path, size and modification time of every file.

    ``uris`` are in the format returned by ``DataFrame.inputFiles``. Spark lists the files in
    parallel and sums their hashes without reading their contents.
    """
    patterns = [re.sub(_GLOB_CHARACTER, r"\\\g<0>", unquote(uri)) for uri in set(uris)]
    df = spark.read.format("binaryFile").load(patterns)
    file_hash = F.xxhash64("path", "length", "modificationTime").cast("decimal(20)")
    return hashlib.sha256(
        repr((uris, df.agg(F.sum(file_hash)).first()[0])).encode()
    ).hexdigest()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, failing if the destination already exists."""
    fs, source_path = _get_filesystem_and_path(spark, path)
    target_path = spark._jvm.org.apache.hadoop.fs.Path(new_path)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"Cannot rename {path} to {new_path}.")


def require_safe_to_overwrite(spark: SparkSession, path: str, own_names: str) -> str:
    """Return ``path`` if it contains only metadata and output matching the ``own_names`` regex.

    Spark's overwrite mode empties the target directory, so this guards against a mistyped path.
    """
    for name in list_names(spark, path):
        if not re.fullmatch(f"{own_names}|{_METADATA_FILE_PATTERN}", name):
            raise FileExistsError(
                f"Will not replace {path}: {name} in it is not earlier output."
            )
    return path


def read_record(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by :func:`write_record_atomically`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_record_atomically(spark: SparkSession, path: str, record: dict) -> None:
    """Write a JSON file atomically, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer published {path} first.")


class RecordLog:
    """An append-only log of JSON records in one directory, numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __len__(self) -> int:
        # Sequence numbers are contiguous, so exponential search finds the end in O(log n) probes.
        low, high = 0, 1
        while exists(self.spark, self._path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if exists(self.spark, self._path(mid)):
                low = mid
            else:
                high = mid
        return low

    def read(self, seq_num: int) -> dict:
        """Return the record with the given sequence number."""
        return read_record(self.spark, self._path(seq_num))

    def read_all(self) -> list[dict]:
        """Return all records, oldest first."""
        return [self.read(seq_num) for seq_num in range(1, len(self) + 1)]

    def publish(self, seq_num: int, record: dict) -> None:
        """Append the next record, failing if a concurrent writer already used ``seq_num``."""
        write_record_atomically(self.spark, self._path(seq_num), record)

    def _path(self, seq_num: int) -> str:
        return f"{self.folder}/{seq_num:08d}.json"
