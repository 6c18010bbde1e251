"""Write WARC 1.1 response and revisit records, and parse records of any type."""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

from marketbars.llm.zip_directory import CorruptArchiveError

RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, payload_digest string,"
    " refers_to string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_HEADER_TERMINATOR = b"\r\n\r\n"
_MAX_LINE_BYTES = 1 << 24


def sanitize_url(url: str) -> str:
    """Percent-encode URL characters that could break a header or an index line."""
    return re.sub(r"[\s\x00-\x1f\x7f<>]", lambda match: quote(match[0]), url)


def encode_record(capture: Mapping[str, Any], date: str) -> bytes:
    """Encode a capture as one gzip member: a revisit if ``refers_to`` is set, else a response."""
    block = (
        _HTTP_HEADER_TEMPLATE.format(len(capture["payload"])).encode()
        + _HEADER_TERMINATOR
    )
    fields = {
        "WARC-Type": "revisit" if capture["refers_to"] else "response",
        "WARC-Record-ID": f"<{capture['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": sanitize_url(capture["url"]),
        "WARC-Payload-Digest": capture["payload_digest"],
        "Content-Type": "application/http; msgtype=response",
    }
    if capture["refers_to"]:
        fields |= {
            "WARC-Refers-To": f"<{capture['refers_to']}>",
            "WARC-Profile": _REVISIT_PROFILE,
        }
    else:
        block += capture["payload"]
    lines = [f"{name}: {value}" for name, value in fields.items()]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        _HEADER_TERMINATOR.join([header, block, b""]), compresslevel=3, mtime=0
    )


def parse_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield the WARC records in a stream as rows matching ``RECORD_SCHEMA``.

    The payload is the undecoded body for HTTP messages, and the whole content block otherwise.
    """
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a WARC record, found {line[:20]!r}")
        fields = _parse_header_fields(stream)
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise CorruptArchiveError("a record is cut short or has no length")
        is_http = fields.get("content-type", "").startswith("application/http")
        yield {
            "record_id": _strip_angle_brackets(fields.get("warc-record-id")),
            "record_type": fields.get("warc-type"),
            "url": _strip_angle_brackets(fields.get("warc-target-uri")),
            "date": fields.get("warc-date"),
            "payload_digest": fields.get("warc-payload-digest"),
            "refers_to": _strip_angle_brackets(fields.get("warc-refers-to")),
            "payload": block.partition(_HEADER_TERMINATOR)[2] if is_http else block,
        }


def open_block_stream(blocks: Iterator[bytes], gzipped: bool) -> BinaryIO:
    """Open a stream that reads lazily from an iterator of byte blocks."""
    stream = io.BufferedReader(_BlockStream(blocks))
    return gzip.GzipFile(fileobj=stream) if gzipped else stream


class _BlockStream(io.RawIOBase):
    def __init__(self, blocks: Iterator[bytes]):
        self._blocks = filter(None, blocks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._blocks, b""))
        n_bytes = min(len(buffer), len(self._rest))
        buffer[:n_bytes], self._rest = self._rest[:n_bytes], self._rest[n_bytes:]
        return n_bytes


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _strip_angle_brackets(value: str | None) -> str | None:
    return value and value.removeprefix("<").removesuffix(">")
