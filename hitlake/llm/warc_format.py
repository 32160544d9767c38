"""Serialization and parsing of WARC 1.1 records, each compressed as a separate gzip member."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
INFO = "warcinfo"
COMPRESSION_LEVEL = 6

_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DIGEST_PREFIX = "sha256:"
_DOUBLE_CRLF = b"\r\n\r\n"


class DamagedArchive(Exception):
    """Raised when an archive's contents do not match its headers or manifest."""


class Capture(NamedTuple):
    """The unique key of a captured page. ``repeat`` disambiguates otherwise identical rows."""

    page_id: int | None
    url: str
    digest: str
    repeat: int = 0

    @property
    def target(self) -> str:
        """The URL with spaces and control characters percent-encoded so it is valid in a header."""
        return (
            re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), self.url)
            or "about:blank"
        )


def build_info_record(file_name: str, date: str) -> bytes:
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _build_record(
        INFO,
        (file_name,),
        date,
        fields,
        b"software: hitlake\r\nformat: WARC File Format 1.1\r\n",
    )


def build_page_record(
    page: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record with the payload, or a revisit record with only HTTP headers if ``original`` is set."""
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
        + _DOUBLE_CRLF
    )
    fields = {
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": _DIGEST_PREFIX + page.digest,
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return _build_record(RESPONSE, page, date, fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original, date),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _build_record(REVISIT, page, date, fields | revisit_fields, http_headers)


def _record_id(record_key: tuple, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii([date, *record_key])).urn}>"


def _build_record(
    record_type: str,
    record_key: tuple,
    date: str,
    fields: Mapping[str, object],
    block: bytes,
) -> bytes:
    header = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(record_key, date),
        "WARC-Date": date,
        **fields,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in header.items() if value is not None),
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF,
        COMPRESSION_LEVEL,
        mtime=0,
    )


def _digest(content: bytes) -> str:
    return _DIGEST_PREFIX + hashlib.sha256(content).hexdigest()


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and digest-verified block from a gzipped archive."""
    with gzip.GzipFile(fileobj=stream, mode="rb") as archive:
        while version := archive.readline():
            lines = (
                line.decode().partition(":")
                for line in iter(lambda: archive.readline().rstrip(b"\r\n"), b"")
            )
            fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
            block = archive.read(int(fields.get("content-length", 0)))
            is_well_formed = (
                version.startswith(b"WARC/")
                and archive.read(len(_DOUBLE_CRLF)) == _DOUBLE_CRLF
            )
            if not is_well_formed or fields.get("warc-block-digest") != _digest(block):
                raise DamagedArchive(
                    f"record {fields.get('warc-record-id')} is malformed or differs from its digest"
                )
            yield fields, block


PAGE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
    "payload_digest string"
)


def to_page_row(fields: Mapping[str, str], block: bytes) -> tuple:
    """Convert a response or revisit to a ``PAGE_SCHEMA`` row. A response's size and digest come from its payload."""
    http_headers, _, payload = block.partition(_DOUBLE_CRLF)
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    if fields["warc-type"] == REVISIT:
        payload = None
        size = int(re.search(rb"Content-Length: (\d+)", http_headers)[1])
        digest = fields["warc-payload-digest"]
    else:
        size, digest = len(payload), _digest(payload)
    url = fields["warc-target-uri"]
    record_type = fields["warc-type"]
    return (
        page_id,
        url,
        record_type,
        refers_to,
        payload,
        size,
        digest.removeprefix(_DIGEST_PREFIX),
    )
