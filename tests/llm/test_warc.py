"""WARC round-trip tests using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest

from clipgauge.llm.warc_reader import resolve_archived_pages, read_warc
from clipgauge.llm.warc_writer import write_warc
from clipgauge.operators import skew
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block: str, extra: str = "") -> str:
    return f"WARC/1.0\r\nWARC-Type: resource\r\n{extra}Content-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r\n"


# Strip the trailing blank line so the last nested record ends at the same offset as the enclosing record.
NESTED_ARCHIVE = (make_warc_record(make_warc_record("inner") * 3) * 40)[:-4]
ROWS = [
    *(
        (key, f"http://example.org/{key}", "<p>the same é</p>")
        for key in range(160, 100, -1)
    ),
    (1, "http://example.org/quoted", NESTED_ARCHIVE),
    (
        2,
        "http://example.org/a b\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "\r\n\r\n😀\x00\r\n",
    ),
    (3, None, None),
    (4, "", ""),
    (5, "http://example.org/" + "long" * 3_000, "x" * 30_000),
    *[(6, "http://example.org/twice", "repeated row")] * 2,
    (7, "http://example.org/again", "repeated row"),
    (None, "http://example.org/nameless", "repeated row"),
]


def expected_pages(rows, min_revisit_bytes: int = 0) -> list[tuple]:
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, text in rows
            if (text or "") == (html or "") and other_id is not None
        )
        record_type, refers_to = (
            ("revisit", canonical_id)
            if page_id != canonical_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (page_id, record_type, len(payload), digest, payload, refers_to)
        )
    return expected


def read_offsets_sequentially(archive: bytes) -> list[int]:
    offsets, position = [], 0
    while position < len(archive):
        offsets.append(position)
        header = archive[position : archive.index(b"\r\n\r\n", position) + 4]
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Record-ID: <urn:uuid:" in header
            and b"WARC-Date" in header
        )
        position += (
            len(header) + int(re.search(rb"\r\nContent-Length: (\d+)", header)[1]) + 4
        )
    return offsets


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("warc") / "an archive é 100%"
    write_warc(
        with_clashing_columns(make_df(spark, PAGES_SCHEMA, ROWS)).repartition(2),
        output_dir,
    )
    return output_dir


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("range_bytes", [2**20, 997])
def test_pages_round_trip_regardless_of_range_size(spark, archives, range_bytes):
    records = read_warc(spark, archives, range_bytes)
    expected = [
        offset
        for file in archives.glob("part-*")
        for offset in read_offsets_sequentially(file.read_bytes())
    ]
    assert_rows(records.select("offset"), zip(expected))
    assert_rows(resolve_archived_pages(records).drop("url"), expected_pages(ROWS))


def test_duplicate_payload_is_stored_once(archives):
    assert (
        sum(file.read_bytes().count(b"the same") for file in archives.glob("part-*"))
        == 1
    )


def test_min_revisit_bytes_applies_without_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    rows = [(1, "u", "tiny"), (2, "u", "tiny"), (3, "u", "large"), (4, "u", "large")]
    write_warc(
        make_df(spark, PAGES_SCHEMA, rows), tmp_path / "out", min_revisit_bytes=5
    )
    assert_rows(
        resolve_archived_pages(read_warc(spark, tmp_path / "out")).drop("url"),
        expected_pages(rows, 5),
    )


def test_reads_external_archives_and_reports_corrupt_records(spark, tmp_path):
    valid_record = make_warc_record("good", extra="Note: folded\r\n\tover lines\r\n")
    files = {
        "whole": valid_record * 2,
        "cut": valid_record + valid_record[:-9],
        "garbled": f"{valid_record}junk{valid_record}",
        "foreign": "no archive",
        "void": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    actual = read_warc(spark, tmp_path, range_bytes=len(valid_record))
    expected = [
        (name, 0, "resource", "folded over lines")
        for name in ("whole", "cut", "garbled")
    ]
    expected += [
        ("whole", len(valid_record), "resource", "folded over lines"),
        ("foreign", 0, "unreadable", None),
    ]
    expected += [
        (name, len(valid_record), "unreadable", None) for name in ("cut", "garbled")
    ]
    assert_rows(
        actual.selectExpr(
            "substring_index(file, '/', -1)", "offset", "record_type", "fields.note"
        ),
        expected,
    )


@pytest.mark.parametrize("range_bytes", [2**20, 5_000])
def test_gzip_members_inside_payloads_are_not_parsed_as_records(
    spark, tmp_path, range_bytes
):
    def gzip_record(block: bytes) -> bytes:
        return gzip.compress(
            b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block),
            compresslevel=0,
        )

    blocks = [b"", gzip_record(b"inner") * 200, b"\x1f\x8b\x08 no member", b"last"]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip_record, blocks)) + gzip_record(b"cut short")[:-3]
    )
    actual = read_warc(spark, tmp_path, range_bytes).select("record_type", "payload")
    assert_rows(actual, [(None, block) for block in blocks] + [("unreadable", None)])


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(make_df(spark, PAGES_SCHEMA, []), tmp_path / "out")
    assert resolve_archived_pages(read_warc(spark, tmp_path / "out")).isEmpty()
