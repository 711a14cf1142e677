"""Tests for WARC round trips and for reading each record exactly once at any split size."""

import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest

from adtally.errors import OutputExistsError
from adtally.llm.warc import read_warc, write_warc
from adtally.llm.warc_format import (
    GZIP_MAGIC,
    CorruptArchiveError,
    build_page_record,
    read_records_in_range,
)
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import row_multiset, list_data_files, make_df

DATE = "2020-01-01T00:00:00Z"


def make_pages_df(spark, rows):
    return make_df(spark, rows, "page_id bigint, url string, html string")


def read_in_ranges(archive, step):
    file, size = io.BytesIO(archive), len(archive)
    return [
        row
        for offset in range(0, size, step)
        for row in read_records_in_range(file, offset, offset + step, size)
    ]


@pytest.mark.parametrize("step", [1, 2, 3, 97, 400, 10**6])
def test_each_record_is_read_once_across_splits(step):
    payloads = [
        b"",
        b"x\r\n\r\nWARC/1.1\r\n",
        GZIP_MAGIC * 9,
        gzip.compress(b"a member, but no record"),
        b"end",
    ]
    records = [
        gzip.decompress(build_page_record(1, "u", payload, None, DATE))
        for payload in payloads
    ]
    # Compression level 0 stores payloads verbatim, so their false record markers appear in the file.
    archive = b"".join(gzip.compress(record, 0) for record in records)
    assert [row["payload"] for row in read_in_ranges(archive, step)] == payloads


@pytest.mark.parametrize("inner_records, step", [(3, 50), (400, 997), (400, 70_000)])
def test_nested_archive_is_not_parsed_as_records(inner_records, step):
    inner = b"".join(
        build_page_record(n, "inner", generate_text(n, 20).encode(), None, DATE)
        for n in range(inner_records)
    )
    payloads = [b"first", inner, b"between", inner]
    records = [
        gzip.decompress(build_page_record(1, "u", payload, None, DATE))
        for payload in payloads
    ]
    archive = b"".join(gzip.compress(record, 0) for record in records)
    assert [row["payload"] for row in read_in_ranges(archive, step)] == payloads


@pytest.mark.parametrize("step", [50, 10**6])
@pytest.mark.parametrize(
    "damage", ["cut short", "broken magic", "flipped byte", "one member"]
)
def test_corrupt_archive_raises(step, damage):
    # Build deliberately corrupted archives.
    record = build_page_record(1, "u", generate_text(1, 200).encode(), None, DATE)
    archive = {
        "cut short": record + record[:-5],
        "broken magic": record + b"?" + record[1:] + record,
        "flipped byte": record + record[:-20] + bytes([record[-20] ^ 1]) + record[-19:],
        "one member": gzip.compress(gzip.decompress(record) * 2),
    }[damage]
    with pytest.raises(CorruptArchiveError):
        read_in_ranges(archive, step)


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_and_duplicate_rows_round_trip(spark, tmp_path):
    output = str(tmp_path / "an archive 100%")
    long_text = generate_text(1, 100_000)
    rows = [
        (1, "a", None),
        (2, None, ""),
        (3, "b\r\nX: é", "😀"),
        (None, "c", "😀"),
        (5, "d", long_text),
        (5, "d", long_text),
    ]
    assert (
        write_warc(
            with_conflicting_columns(make_pages_df(spark, rows), "payload", "original"),
            output,
        )
        == 6
    )
    records_df = read_warc(spark, output, split_bytes=9000)
    assert row_multiset(
        records_df.select("page_id", "url", "record_type", "refers_to", "payload")
    ) == {
        (1, "a", "revisit", 2, None): 1,
        (2, "about:blank", "response", None, b""): 1,
        (3, "b%0D%0AX:%20é", "response", None, "😀".encode()): 1,
        (None, "c", "revisit", 3, None): 1,
        (5, "d", "response", None, long_text.encode()): 2,
    }
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    digests = [
        (page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        for page_id, data in payloads
    ]
    records = records_df.collect()
    assert Counter(
        (row.page_id, row.payload_bytes, row.payload_digest) for row in records
    ) == Counter(digests)
    assert {row.refers_to_record for row in records} - {None} < {
        row.record_id for row in records
    }
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n")
            for file in list_data_files(output)
        )
        == 6
    )
    with pytest.raises(OutputExistsError):
        write_warc(make_pages_df(spark, rows), output)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, output):
    write_warc(
        make_pages_df(spark, [(n, "u", "é" * (1 + n % 2)) for n in range(4)]),
        output,
        min_revisit_bytes=4,
    )
    records_df = read_warc(spark, output).select("page_id", "refers_to")
    assert dict(records_df.collect()) == {0: None, 1: 3, 2: None, 3: None}
