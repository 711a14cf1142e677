"""Serialize WARC 1.1 records as individual gzip members and read them from a byte range."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
COMPRESSION_LEVEL = 4
READ_BYTES = 2**13
# Far more compressed bytes than are needed to decode a record's first lines.
PROBE_BYTES = 2**17
# Deflate stores incompressible data verbatim, but inserts a block header at least this often.
STORED_BLOCK_BYTES = 2**16 - 1
RECORD_START = re.compile(rb"WARC/\d+\.\d+\r\n[\w-]+:")
BLANK_LINE = b"\r\n\r\n"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"
# Characters that would break a header line.
CONTROL_OR_SPACE = re.compile(r"[\x00-\x20\x7f]")
# Extension fields, which other readers ignore.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or truncated, so continuing to read would lose records."""


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Build a gzipped response record, or a revisit record if ``original`` (page_id, url) is given."""
    digest = payload_digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block += BLANK_LINE if original else BLANK_LINE + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID: page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    record = "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE
    return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)


def read_records_in_range(
    file: BinaryIO, start: int, end: int, file_size: int
) -> Iterator[dict]:
    """Yield the records whose gzip members start in the byte range ``[start, end)``.

    The last record is read in full, even past ``end``, and must be followed by EOF or by a record
    boundary that the next split accepts. This ensures that corruption between splits is detected.
    """
    offset = _find_first_member(file, start, end, file_size) if start else 0
    while offset is not None and offset < file_size:
        if offset >= end:
            if _find_broken_record_chain(file, offset, file_size):
                raise CorruptArchiveError(
                    f"the records from byte {offset} on are not whole"
                )
            return
        record, length = _inflate_member(file, offset)
        yield _parse_record(record, offset) | {"offset": offset, "length": length}
        offset += length


def _find_first_member(
    file: BinaryIO, start: int, end: int, file_size: int
) -> int | None:
    """Return the offset of the first valid record in the range, or None.

    The gzip magic bytes can also occur by chance or inside payloads, so each candidate is validated.
    """
    rejected_offsets = set()
    for chunk_start in range(start, end, PROBE_BYTES):
        file.seek(chunk_start)
        data = file.read(min(PROBE_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1)
        for candidate in re.finditer(re.escape(GZIP_MAGIC), data):
            offset = chunk_start + candidate.start()
            if offset not in rejected_offsets:
                if not (
                    broken_chain := _find_broken_record_chain(file, offset, file_size)
                ):
                    return offset
                rejected_offsets.update(broken_chain)
    return None


def _find_broken_record_chain(file: BinaryIO, start: int, file_size: int) -> list[int]:
    """Return the record offsets from ``start`` if the chain breaks within one stored block, else [].

    An archive nested in a payload can expose valid headers. However, its records can neither extend
    beyond one stored block nor reach EOF, whereas top-level records always do one or the other.
    """
    offsets, offset = [], start
    while offset < file_size and offset - start <= STORED_BLOCK_BYTES:
        offsets.append(offset)
        if not _is_record_start(file, offset):
            return offsets
        try:
            offset += _inflate_member(file, offset)[1]
        except CorruptArchiveError:
            return offsets
    return []


def _is_record_start(file: BinaryIO, offset: int) -> bool:
    file.seek(offset)
    try:
        prefix = zlib.decompressobj(GZIP_WBITS).decompress(file.read(PROBE_BYTES), 64)
    except zlib.error:
        return False
    return RECORD_START.match(prefix) is not None


def _inflate_member(file: BinaryIO, offset: int) -> tuple[bytes, int]:
    file.seek(offset)
    decompressor = zlib.decompressobj(GZIP_WBITS)
    chunks = []
    bytes_read = 0
    while not decompressor.eof:
        data = file.read(READ_BYTES)
        if not data:
            raise CorruptArchiveError(f"the record at byte {offset} is cut short")
        try:
            chunks.append(decompressor.decompress(data))
        except zlib.error as error:
            raise CorruptArchiveError(
                f"the record at byte {offset} can't be inflated: {error}"
            ) from error
        bytes_read += len(data)
    return b"".join(chunks), bytes_read - len(decompressor.unused_data)


def _parse_record(record: bytes, offset: int) -> dict:
    header, _, rest = record.partition(BLANK_LINE)
    fields = _parse_header_fields(header)
    length = _parse_int(fields.get("content-length"))
    if not RECORD_START.match(header) or length is None or rest[length:] != BLANK_LINE:
        raise CorruptArchiveError(
            f"the gzip member at byte {offset} is not exactly one record"
        )
    payload, http_fields = rest[:length], {}
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
        http_fields = _parse_header_fields(http_header)
    row = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get(PAGE_ID.lower())),
        "refers_to": _parse_int(fields.get(REFERS_TO_PAGE_ID.lower())),
        "refers_to_record": fields.get("warc-refers-to"),
    }
    if row["record_type"] == "revisit":
        declared_digest = (
            fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        )
        return row | {
            "payload_bytes": _parse_int(http_fields.get("content-length")),
            "payload_digest": declared_digest,
        }
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": payload_digest(payload),
    }


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = header.decode(errors="replace").split("\r\n")[1:]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _format_target_uri(url: str | None) -> str:
    return CONTROL_OR_SPACE.sub(lambda match: quote(match[0]), url or PLACEHOLDER_URL)


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {_format_target_uri(url)}').urn}>"
