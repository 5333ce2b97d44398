"""Tests for WARC write/read round trips. The corrupt records used here are synthetic."""

import base64
import gzip
import hashlib
import zlib
from bisect import bisect
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelfcast.llm import warc_format
from shelfcast.llm.warc import (
    ArchiveLayout,
    build_page_index,
    read_archives,
    write_archives,
)
from tests.support import frame, collect_sorted_rows, settings

PAGES_SCHEMA = "page_id bigint, url string, html string"
TINY_LAYOUT = ArchiveLayout(segment_bytes=150, chunk_bytes=7)
NESTED_WARC_PAYLOAD = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\ny\r\n\r\n0\r\n\r\n"
WARC_RESPONSE_HEADERS = {
    "Content-Type": "application/http; msgtype=response",
    "WARC-Type": "response",
}


def digest(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def build_warc_record(record_id: str, block: bytes, headers: dict) -> bytes:
    headers = {"WARC-Record-ID": record_id, "Content-Length": len(block), **headers}
    header_text = "".join(f"{field}: {value}\r\n" for field, value in headers.items())
    return f"WARC/1.0\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def segment(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    if segment_number == 1:
        return build_warc_record(
            origin_id, block, {**WARC_RESPONSE_HEADERS, "WARC-Segment-Number": 1}
        )
    headers = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": origin_id}
    headers["warc-segment-number"] = segment_number
    if total_length is not None:
        headers["WARC-Segment-Total-Length"] = total_length
    return build_warc_record(f"{origin_id}-{segment_number}", block, headers)


def test_round_trip_with_segments_revisits_and_edge_cases(
    spark, tmp_path, no_broadcasts
):
    long_html = "größer 語 " * 3000
    html_by_id = {
        1: "same",
        9: "same",
        4: "same",
        2: None,
        3: "",
        5: NESTED_WARC_PAYLOAD,
        -6: long_html,
        7: long_html,
    }
    rows = [(id_, f"http://a.example/{id_}", html) for id_, html in html_by_id.items()]
    rows += [
        (8, "http://a.example/\r\nPage-ID: 0", "\0"),
        (None, None, "same"),
        rows[0],
        rows[-1],
    ]
    pages_df = frame(spark, PAGES_SCHEMA, rows).withColumns(
        {"key": F.lit(1), "payload": F.lit(2)}
    )
    write_archives(pages_df, str(tmp_path / "out"), TINY_LAYOUT)
    records_df = read_archives(spark, str(tmp_path / "out"))

    responses = collect_sorted_rows(
        records_df.filter("record_type = 'response'"), "page_id", "payload"
    )
    expected_responses = [
        (3, ""),
        (5, NESTED_WARC_PAYLOAD),
        (7, long_html),
        (7, long_html),
        (8, "\0"),
        (9, "same"),
    ]
    assert responses == [(id_, html.encode()) for id_, html in expected_responses]
    original_ids = {html: id_ for id_, html in expected_responses}
    expected = [
        (id_, len(html.encode()), digest(html))
        + (
            ("response", None)
            if original_ids[html] == id_
            else ("revisit", original_ids[html])
        )
        for id_, html in ((id_, html or "") for id_, _, html in rows)
    ]
    index_rows = (
        build_page_index(records_df)
        .filter("problem IS NULL")
        .drop("url", "problem")
        .collect()
    )
    assert sorted(map(tuple, index_rows), key=repr) == sorted(expected, key=repr)


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    payload = bytes(range(256))
    pages_df = frame(
        spark,
        "page_id int, url string, html binary",
        [(1, "http://a.example", payload)],
    )
    write_archives(pages_df, str(tmp_path / "out"), ArchiveLayout(segment_bytes=150))
    remaining = b"".join(path.read_bytes() for path in tmp_path.glob("out/*.warc.gz"))
    members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [member.split(b"\r\n")[1][11:] for member in members] == [
        b"response",
        b"continuation",
        b"continuation",
    ]
    assert [b"WARC-Segment-Total-Length" in member for member in members] == [
        False,
        False,
        True,
    ]
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path / "out")), "payload"
    ) == [(payload,)]
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages_df, str(tmp_path / "out"))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    write_archives(pages_df, str(tmp_path / "out"), ArchiveLayout(min_revisit_bytes=3))
    index_df = build_page_index(read_archives(spark, str(tmp_path / "out")))
    assert collect_sorted_rows(index_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]


def test_third_party_segments_are_reassembled_across_files_and_validated(
    spark, tmp_path
):
    block = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    block += b"A;note=1\r\n0123456789\r\n2\r\nab\r\n0\r\nTrailer: x\r\n\r\n"
    parts = [block[start : start + 8] for start in range(0, len(block), 8)]
    valid_segments = [segment("good", n, part) for n, part in enumerate(parts[:-1], 1)]
    valid_segments.append(segment("good", len(parts), parts[-1], len(block)))
    edge_case_records = [
        *(segment("gap", 1, b"a"), segment("gap", 3, b"c", 2)),
        *(segment("short", 1, b"a"), segment("short", 2, b"b", 3)),
        *(segment("unfinished", 1, b"a"), segment("headless", 2, b"b", 2)),
        build_warc_record("framing", block[:60], WARC_RESPONSE_HEADERS),
        build_warc_record(
            "digest",
            block,
            {**WARC_RESPONSE_HEADERS, "WARC-Payload-Digest": f"sha1:{digest('other')}"},
        ),
        build_warc_record("length", b"abc", {"Content-Length": 2}),
        build_warc_record(
            "plain", b"HTTP/1.0 200 OK\r\n\r\nbody", WARC_RESPONSE_HEADERS
        ),
        build_warc_record(
            "lonely", b"", {"WARC-Type": "revisit", "WARC-Refers-To": "absent"}
        ),
        build_warc_record("cut", b"abcdef", {})[:-7],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(valid_segments[::-2]))
    second_archive = b"".join(
        valid_segments[-2::-2] + valid_segments[3:5] + edge_case_records
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(second_archive))
    records_df = read_archives(spark, str(tmp_path))
    assert collect_sorted_rows(records_df, "record_id", "payload", "problem") == [
        ("cut", None, "wrong content length"),
        ("digest", None, "wrong payload digest"),
        ("framing", None, "broken chunked framing"),
        ("gap", None, "missing or conflicting segments"),
        ("good", b"0123456789ab", None),
        ("headless", None, "missing or conflicting segments"),
        ("length", None, "wrong content length"),
        ("lonely", None, None),
        ("plain", b"body", None),
        ("short", None, "wrong total length"),
        ("unfinished", None, "missing or conflicting segments"),
    ]
    revisits_df = build_page_index(records_df).filter("record_type = 'revisit'")
    assert collect_sorted_rows(revisits_df, "problem") == [("missing response",)]


def test_duplicate_segmented_records_do_not_skew_partitions(
    spark, tmp_path, no_broadcasts
):
    block = b"HTTP/1.0 200 OK\r\n\r\nbody"
    segmented_record = segment("hot", 1, block[:9]) + segment(
        "hot", 2, block[9:], len(block)
    )
    for name in "abc":
        (tmp_path / f"{name}.warc.gz").write_bytes(
            gzip.compress(segmented_record * 1000)
        )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        records_df = read_archives(spark, str(tmp_path)).withColumn(
            "task", F.spark_partition_id()
        )
        partition_counts = (
            records_df.groupBy("task", "record_id", "payload").count().collect()
        )
    assert {(row.record_id, row.payload) for row in partition_counts} == {
        ("hot", b"body")
    }
    sizes = [row["count"] for row in partition_counts]
    assert sum(sizes) == 3000 and max(sizes) < 1000


def test_payloads_are_validated_even_when_not_returned(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\r\n\r\nbody"
    raw_records = [
        *(segment("long", 1, block[:9]), segment("long", 2, block[9:], len(block))),
        *(
            segment("rival", 1, b"a"),
            segment("rival", 2, b"b", 2),
            segment("rival", 2, b"c", 2),
        ),
        segment("", 2, b"b", 2),
        build_warc_record("short", block, WARC_RESPONSE_HEADERS),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(raw_records))
    records_df = read_archives(spark, str(tmp_path), payloads=False)
    assert collect_sorted_rows(
        records_df, "record_id", "payload", "payload_digest", "problem"
    ) == [
        ("-2", None, None, "segment without an origin"),
        ("long", None, digest("body"), None),
        ("rival", None, None, "missing or conflicting segments"),
        ("short", None, digest("body"), None),
    ]


def test_records_report_source_archive_of_first_segment(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\r\n\r\nbody"
    remaining = segment("long", 2, block[9:], len(block)) + build_warc_record(
        "short", block, WARC_RESPONSE_HEADERS
    )
    (tmp_path / "a.warc").write_bytes(segment("long", 1, block[:9]))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(remaining + segment("lost", 2, b"b", 2))
    )
    records_df = read_archives(spark, str(tmp_path))
    actual = collect_sorted_rows(
        records_df.select("record_id", F.substring_index("archive", "/", -1))
    )
    assert actual == [("long", "a.warc"), ("lost", None), ("short", "b.warc.gz")]


def test_corrupt_gzip_raises_despite_ignore_corrupt_files(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(build_warc_record("one", b"body", {}))[:-20]
    )
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Py4JJavaError, match="cut.warc.gz"):
            read_archives(spark, str(tmp_path))


def test_salvage_reports_truncation_at_any_offset_within_member(spark, tmp_path):
    block = warc_format.HTTP_RESPONSE_HEADER + warc_format.chunked(b"body", 3)
    members = [
        gzip.compress(build_warc_record(str(number), block, WARC_RESPONSE_HEADERS))
        for number in range(4)
    ]
    data = b"".join(members)
    member_ends = list(accumulate(map(len, members)))
    truncation_offsets = [
        offset for offset in range(1, len(data), 5) if offset not in member_ends
    ]
    for offset in [*truncation_offsets, len(data)]:
        (tmp_path / f"{offset}.warc.gz").write_bytes(data[:offset])
    file_size = F.regexp_extract("archive", r"(\d+)\.warc\.gz$", 1).cast("int")
    records_df = read_archives(spark, str(tmp_path), salvage=True).withColumn(
        "size", file_size
    )
    assert collect_sorted_rows(records_df.filter("problem IS NOT NULL"), "size") == [
        (offset,) for offset in truncation_offsets
    ]
    valid_rows = collect_sorted_rows(
        records_df.filter("problem IS NULL"), "size", "record_id", "payload"
    )
    required_rows = {
        (offset, str(n), b"body")
        for offset in truncation_offsets
        for n in range(bisect(member_ends, offset) - 2)
    }
    assert required_rows and required_rows <= set(valid_rows)
    assert valid_rows[-4:] == [(len(data), str(number), b"body") for number in range(4)]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archives(frame(spark, PAGES_SCHEMA, []), str(tmp_path / "out"))
    assert build_page_index(read_archives(spark, str(tmp_path / "out"))).collect() == []


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert (
        warc_format.decode_chunked(warc_format.chunked(payload, chunk_size)) == payload
    )


@given(
    st.lists(st.binary() | st.just(NESTED_WARC_PAYLOAD.encode()), max_size=4),
    st.integers(1, 90),
)
def test_record_parsing_is_independent_of_chunk_boundaries(blocks, chunk_size):
    data = b"junk\r\n" + b"".join(
        build_warc_record("id", block, {}) for block in blocks
    )
    chunks = (
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    )
    malformed_record, *records = warc_format.parse_records(chunks)
    assert malformed_record.problem == "unreadable header"
    assert [(record.block, record.problem) for record in records] == [
        (block, None) for block in blocks
    ]
