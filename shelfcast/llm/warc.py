"""Write pages to WARC archives and read archives, including segmented records.

All I/O goes through Spark's built-in readers and writers, so any file system is supported and task
retries are idempotent. Each compressed archive is streamed through one task in a single pass.
Unsegmented records are decoded without a shuffle. Only segments are shuffled, keyed by origin ID,
because a record can span several files. Segments are deduplicated map-side, so each record is
reassembled once regardless of how many copies are stored.
"""

import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import warc_format as warc
from shelfcast.llm.batches import arrow_schema, rows_to_batches, batches_to_rows
from shelfcast.llm.frames import broadcast_if_small, column, materialise
from shelfcast.llm.skew import lookup_join, with_group_aggregates
from shelfcast.sources import files

_HEADER_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, captured_at string, "
    "refers_to string, archive string"
)
_CONTENT_SCHEMA = (
    "payload binary, payload_bytes bigint, payload_digest string, problem string"
)
RECORD_SCHEMA = f"{_HEADER_SCHEMA}, {_CONTENT_SCHEMA}"

_SEGMENT_SCHEMA = (
    "origin string, number bigint, total bigint, decoding array<string>, block binary"
)
_PARSED_SCHEMA = f"{RECORD_SCHEMA}, {_SEGMENT_SCHEMA}"
_REASSEMBLED_SCHEMA = f"origin string, has_first boolean, {_CONTENT_SCHEMA}"

# Header fields needed to decode and validate a block.
_DECODING_FIELDS = ("warc-type", "content-type", "warc-payload-digest")

# Compressed archives are read as text, split at every potential record boundary.
_RECORD_SEPARATOR = warc.BLANK_LINE + warc.RECORD_START

_FILE_PATH_COLUMN = "_metadata.file_path"


@dataclass(frozen=True, kw_only=True)
class ArchiveLayout:
    """Storage options for writing archives.

    Blocks larger than ``segment_bytes`` are split across continuation records. HTTP bodies use
    chunked transfer encoding with chunks of ``chunk_bytes``. Payloads of at least
    ``min_revisit_bytes`` are deduplicated, with the duplicates written as revisit records.
    """

    segment_bytes: int = 16_384
    chunk_bytes: int = 4096
    min_revisit_bytes: int = 0
    gzip_level: int = 3

    def __post_init__(self) -> None:
        if min(self.segment_bytes, self.chunk_bytes) < 1:
            raise ValueError("segment_bytes and chunk_bytes must be positive.")


DEFAULT_ARCHIVE_LAYOUT = ArchiveLayout()


def _record_id(key: bytes) -> str:
    return f"<{uuid.UUID(bytes=key, version=3).urn}>"


def _serialise_page(
    page: dict, warc_date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["key"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": warc.escape_target_uri(page["url"]) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{warc.encode_base32(page['digest'])}",
        "Page-ID": page["page_id"],
        "Content-Type": warc.HTTP_TYPE,
    }
    block = warc.HTTP_RESPONSE_HEADER
    if page["original"] is None:
        block += warc.chunked(page["payload"], layout.chunk_bytes)
    else:
        fields["WARC-Type"] = "revisit"
        fields["WARC-Profile"] = warc.REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["original"])
    return warc.serialise_segments(fields, block, layout.segment_bytes)


def _gzip_record(record: bytes, level: int) -> bytes:
    """Compress a record into its own gzip member, omitting the trailing zero byte.

    Spark restores that byte as the line separator. A member ends with the high byte of its
    uncompressed size, which is zero below 16 MiB. If it is non-zero, an empty member is appended.
    """
    member = zlib.compress(record, level, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def _deduplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Replace each duplicate payload with the key of the canonical record, in ``original``."""
    eligible = pages.filter(F.length("payload") >= min_bytes).drop("payload")
    duplicates = with_group_aggregates(
        materialise(eligible, "payload-digests"),
        ["digest"],
        "key",
        having="copies > 1",
        copies=F.count("*"),
        original=F.max(F.struct("page_id", "key"))["key"],
    )
    revisits = materialise(
        duplicates.filter("key != original").drop("copies"), "revisits"
    )
    responses = pages.join(
        broadcast_if_small(revisits.select("key")), "key", "left_anti"
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = DEFAULT_ARCHIVE_LAYOUT,
    captured_at: datetime.datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write one record per row to ``*.warc.gz`` files in ``output_dir``, which must not exist yet.

    Payloads may be text (stored as UTF-8) or binary; null is treated as empty. Among rows with the
    same payload, the one with the highest integer ID becomes the response and the rest become
    revisit records. Null IDs sort lowest, and a missing URL becomes ``about:blank``. Duplicate rows
    produce duplicate records. Other columns are ignored, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    schema = arrow_schema("value binary")
    captured_at_utc = (captured_at or datetime.datetime.now()).astimezone(datetime.UTC)
    warc_date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            {"value": _gzip_record(record, layout.gzip_level)}
            for page in batches_to_rows(batches)
            for record in _serialise_page(page, warc_date, layout)
        )
        return rows_to_batches(lines, schema, "value")

    keyed_pages = (
        pages.select(
            column(id_column).cast("long").alias("page_id"),
            column(url_column).alias("url"),
            F.coalesce(column(payload_column).cast("binary"), F.lit(b"")).alias(
                "payload"
            ),
        )
        .withColumn("digest", F.unhex(F.sha1("payload")))
        .withColumn("key", F.unhex(F.md5(F.concat_ws(" ", F.hex("digest"), "page_id"))))
    )
    lines = _deduplicate_payloads(keyed_pages, layout.min_revisit_bytes).mapInArrow(
        serialise, "value binary"
    )
    lines.select(F.col("value").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    for name in files.list_names(spark, output_dir):
        if name.endswith(".txt"):
            path = f"{output_dir}/{name}"
            files.rename(spark, path, path.removesuffix(".txt") + ".warc.gz")


def _glob_reader(spark: SparkSession, pattern: str) -> DataFrameReader:
    return spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)


def _read_archive_chunks(spark: SparkSession, path: str, salvage: bool) -> DataFrame:
    """Read archives as byte chunks. Neither reader splits files across tasks, so order is kept."""
    reader = _glob_reader(spark, "*.warc.gz").option("ignoreCorruptFiles", salvage)
    compressed = reader.text(path, lineSep=_RECORD_SEPARATOR.decode())
    uncompressed = _glob_reader(spark, "*.warc").load(path, "binaryFile")
    chunks = compressed.select(_FILE_PATH_COLUMN, F.col("value").cast("binary"))
    return chunks.union(uncompressed.select(_FILE_PATH_COLUMN, "content")).toDF(
        "archive", "piece"
    )


def _find_unreadable_archives(
    spark: SparkSession, path: str, parsed: DataFrame
) -> DataFrame:
    """Return a row per compressed file that yielded no records. Files are listed, not reread."""
    archives = (
        _glob_reader(spark, "*.warc.gz")
        .load(path, "binaryFile")
        .select(_FILE_PATH_COLUMN)
        .toDF("archive")
    )
    unreadable = archives.join(
        parsed.select("archive").distinct(), "archive", "left_anti"
    )
    return unreadable.withColumn("problem", F.lit("no readable record"))


def _parse_archives(
    batches: Iterable[pa.RecordBatch], payloads: bool
) -> Iterator[dict]:
    for archive, rows in groupby(batches_to_rows(batches), itemgetter("archive")):
        chunks = (
            _RECORD_SEPARATOR + row["piece"] if i else row["piece"]
            for i, row in enumerate(rows)
        )
        for record in warc.parse_records(chunks):
            yield _record_to_row(record, payloads) | {"archive": archive}


def _decode_payload(record: warc.Record) -> dict:
    """Return the decoded payload, its size and its digest, verifying any declared SHA-1 digest."""
    if record.problem:
        raise warc.CorruptRecordError(record.problem)
    algorithm, _, expected = (
        record.fields.get("warc-payload-digest", "").upper().partition(":")
    )
    expected = expected if algorithm == "SHA1" else None
    if record.fields.get("warc-type") == "revisit":
        return {"payload_digest": expected}
    body, is_chunked = record.block, False
    if record.fields.get("content-type", "").startswith("application/http"):
        body, is_chunked = warc.extract_http_body(record.block)
    payload = warc.decode_chunked(body) if is_chunked else body
    digest = hashlib.sha1(payload).digest()
    # Some crawlers hex-encode the digest, or compute it before decoding the chunked body.
    if expected not in (None, warc.encode_base32(digest), digest.hex().upper()):
        if expected != warc.encode_base32(hashlib.sha1(body).digest()):
            raise warc.CorruptRecordError("wrong payload digest")
    return {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": warc.encode_base32(digest),
    }


def _extract_content(record: warc.Record, payloads: bool) -> dict:
    try:
        content = _decode_payload(record)
    except warc.CorruptRecordError as error:
        return {"problem": str(error)}
    return content if payloads else content | {"payload": None}


def _record_to_row(record: warc.Record, payloads: bool) -> dict:
    """Convert a record to a row of header fields plus decoded content, or a segment's raw block."""
    fields = record.fields
    header = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": warc.parse_int64(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
    }
    if record.problem or "warc-segment-number" not in fields:
        return header | _extract_content(record, payloads)
    origin_id = fields.get("warc-segment-origin-id", header["record_id"])
    if not origin_id:
        return header | {"problem": "segment without an origin"}
    number = warc.parse_int64(fields["warc-segment-number"])
    return header | {
        "origin": origin_id,
        "number": number,
        "total": warc.parse_int64(fields.get("warc-segment-total-length")),
        "decoding": (
            [fields.get(name, "") for name in _DECODING_FIELDS] if number == 1 else None
        ),
        "block": record.block,
    }


def _group_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin into ``decoding``, sorted distinct ``parts`` and any ``problem``."""
    parts = F.col("parts")
    is_sequential = parts["number"] == F.sequence(F.lit(1), F.size(parts)).cast(
        "array<bigint>"
    )
    length = F.aggregate(
        parts["block"], F.lit(0).cast("long"), lambda acc, x: acc + F.length(x)
    )
    problem = F.when(
        ~is_sequential | F.isnull("total"), "missing or conflicting segments"
    ).when(length != F.col("total"), "wrong total length")
    return (
        segments.groupBy("origin")
        .agg(
            F.max("decoding").alias("decoding"),
            F.sort_array(F.collect_set(F.struct("number", "block"))).alias("parts"),
            F.max("total").alias("total"),
        )
        .withColumn("problem", problem)
    )


def _reassemble_segments(segments: DataFrame, payloads: bool) -> DataFrame:
    """Reassemble one record per first segment, and emit an error row for origins without one."""
    schema = arrow_schema(_REASSEMBLED_SCHEMA)

    def reassemble_record(group: dict) -> dict:
        fields = dict(zip(_DECODING_FIELDS, group["decoding"] or ()))
        block = b"".join(part["block"] for part in group["parts"])
        content = _extract_content(
            warc.Record(fields, block, group["problem"]), payloads
        )
        return {"origin": group["origin"], "has_first": bool(fields), **content}

    def reassemble_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            map(reassemble_record, batches_to_rows(batches)), schema, "payload"
        )

    contents = materialise(
        _group_segments(segments).mapInArrow(reassemble_batches, _REASSEMBLED_SCHEMA),
        "reassembled",
    )
    first_segments = segments.filter("number = 1").select(
        "origin", *arrow_schema(_HEADER_SCHEMA).names, "place"
    )
    records = lookup_join(first_segments, contents, "origin", "place").drop(
        "origin", "place"
    )
    orphans = contents.filter("NOT has_first").withColumnRenamed("origin", "record_id")
    return records.unionByName(orphans, allowMissingColumns=True).drop("has_first")


def read_archives(
    spark: SparkSession, path: str, payloads: bool = True, salvage: bool = False
) -> DataFrame:
    """Read the ``*.warc.gz`` and ``*.warc`` files under ``path``, one row per logical record.

    The result follows ``RECORD_SCHEMA``. Archives are parsed eagerly and materialised to shared
    storage. With ``payloads=False``, payloads are decoded, measured and validated, then dropped.

    Segments are reassembled by segment number and validated against their total length, and chunked
    HTTP bodies are decoded. A corrupt record has a ``problem`` and no payload, and never fails the
    job. Revisit records carry only the payload digest. Duplicate records are preserved.
    Uncompressed files are loaded whole and must be under 2 GB. ``archive`` is the URI of the file
    where a record starts, or null if its first segment is missing.

    A truncated or corrupt gzip stream fails the job. With ``salvage=True``, the records before the
    corruption are returned instead (up to the last two may be lost), plus one row with a
    ``problem``. Spark can't distinguish corruption from a transient read error, so consider
    retrying the reported files. Truncation exactly at a gzip member boundary is not detected.
    """
    chunks = _read_archive_chunks(
        spark, files.require_path(spark, path, "the archives"), salvage
    )
    schema = arrow_schema(_PARSED_SCHEMA)

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            _parse_archives(batches, payloads), schema, "payload", "block"
        )

    parsed = materialise(chunks.mapInArrow(parse, _PARSED_SCHEMA), "records")
    # Duplicate records can only be distinguished by their storage location.
    location_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    segments = parsed.withColumn("place", location_hash).filter("origin IS NOT NULL")
    unsegmented = parsed.filter("origin IS NULL").select(
        arrow_schema(RECORD_SCHEMA).names
    )
    if salvage:
        unsegmented = unsegmented.unionByName(
            _find_unreadable_archives(spark, path, parsed), allowMissingColumns=True
        )
    return unsegmented.unionByName(_reassemble_segments(segments, payloads))


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index of the responses and revisits from :func:`read_archives`, without payloads.

    Each revisit takes its payload size from the response it references, and ``refers_to`` is set to
    that response's page ID. If the response is missing or corrupt, ``problem`` is set instead.
    """
    captures = records.filter(
        "record_type IN ('response', 'revisit') OR problem IS NOT NULL"
    )
    captures = materialise(captures.drop("payload"), "captures")
    responses = (
        captures.filter("record_type = 'response' AND problem IS NULL")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.max(F.struct("page_id", "payload_bytes")).alias("response"))
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = lookup_join(
        captures.filter(is_revisit), responses, "refers_to", "record_id", "left"
    )
    reference_error = F.when(is_revisit & F.isnull("response"), "missing response")
    return revisits.unionByName(
        captures.filter(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        F.coalesce("payload_bytes", "response.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("response.page_id").alias("refers_to"),
        "url",
        F.coalesce("problem", reference_error).alias("problem"),
    )
