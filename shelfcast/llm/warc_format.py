"""Serialise and parse WARC records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import base64
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

CRLF = b"\r\n"
BLANK_LINE = 2 * CRLF
RECORD_START = b"WARC/1."

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_TYPE = "application/http;msgtype=response"
HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_CHUNK_HEADER = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


class CorruptRecordError(ValueError):
    """Raised when a record's content can't be recovered. The message gives the reason."""


class Record(NamedTuple):
    """A parsed WARC record with lowercase header field names."""

    fields: dict[str, str]
    block: bytes
    problem: str | None = None


def encode_base32(digest: bytes) -> str:
    """Encode a digest as Base32, the encoding used in WARC headers."""
    return base64.b32encode(digest).decode()


def escape_target_uri(url: str | None) -> str | None:
    """Percent-encode spaces and control characters so the URL is safe to use in a header."""
    return url and _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def parse_int64(value: str | None) -> int | None:
    """Parse a field value as a 64-bit integer, returning None if it is missing or invalid."""
    is_valid = (
        value
        and re.fullmatch("-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
    )
    return int(value) if is_valid else None


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailers."""
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(body, offset):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if end > len(body) or not (line_end := _LINE_END.match(body, end)):
            break
        chunks.append(body[header.end() : end])
        offset = line_end.end()
    raise CorruptRecordError("broken chunked framing")


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields of a WARC or HTTP header, skipping the start line."""
    lines = _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace")).split("\n")[
        1:
    ]
    pairs = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t\r") for name, _, value in pairs}


def extract_http_body(block: bytes) -> tuple[bytes, bool]:
    """Return the raw body of an HTTP message and whether it uses chunked transfer encoding."""
    header, *body = _HEADER_END.split(block, maxsplit=1)
    encoding = _parse_header_fields(header).get("transfer-encoding", "")
    return b"".join(body), any(body) and encoding.lower().endswith("chunked")


def _serialise_record(fields: dict, block: bytes) -> bytes:
    fields = {**fields, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def serialise_segments(
    fields: dict, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialise a record, splitting a large block into a first segment and continuation records."""
    if len(block) <= segment_bytes:
        yield _serialise_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield _serialise_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        stop = start + segment_bytes
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id[:-1]}#{number}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if stop >= len(block) else None,
        }
        yield _serialise_record(continuation, block[start:stop])


def _pop_record(buffer: bytearray, at_end: bool) -> Record | None:
    """Remove and return the first record in the buffer, or return None if more input is needed."""
    header_end = buffer.find(BLANK_LINE)
    fields = (
        _parse_header_fields(buffer[:header_end])
        if header_end > 0 and buffer.startswith(RECORD_START)
        else {}
    )
    length = parse_int64(fields.get("content-length"))
    problem = "unreadable header"
    if length is not None and length >= 0:
        start = header_end + len(BLANK_LINE)
        end = start + length + len(BLANK_LINE)
        if end > len(buffer) and not at_end:
            return None
        if buffer[start + length : end] == BLANK_LINE:
            block = bytes(buffer[start : start + length])
            del buffer[:end]
            return Record(fields, block)
        problem = "wrong content length"
    next_boundary = buffer.find(CRLF + RECORD_START)
    if next_boundary < 0 and not at_end:
        return None
    del buffer[: len(buffer) if next_boundary < 0 else next_boundary + len(CRLF)]
    return Record(fields, b"", problem)


def parse_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Parse the records of one archive from a stream of arbitrarily sized byte chunks.

    Records are framed by their declared length, so a block may contain anything, even another
    archive. Corrupt data yields a record with a ``problem``, and parsing resumes at the next one.
    """
    buffer = bytearray()
    for chunk in chain(chunks, [None]):
        buffer += chunk or b""
        while True:
            while buffer.startswith(CRLF):
                del buffer[: len(CRLF)]
            if not buffer or not (record := _pop_record(buffer, at_end=chunk is None)):
                break
            yield record
