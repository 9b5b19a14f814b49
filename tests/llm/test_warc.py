"""Tests for writing and reading WARC files. All pages and records are synthetic."""

import gzip

import pytest

from loanloom.llm.warc_reader import header_field, read_warc, restore_payloads
from loanloom.llm.warc_writer import PAGE_ID, REFERS_TO_PAGE_ID, write_warc
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def record(payload):
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def stored_member(payload):
    """Build a record as an uncompressed gzip member, so the payload appears verbatim in the file."""
    return gzip.compress(record(payload), compresslevel=0)


@pytest.mark.parametrize("gzip_level", [1, None])
def test_warc_round_trip_preserves_pages(spark, frame, tmp_path, gzip_level):
    duplicate_html = "é" * 50
    small_html = "x" * 99
    nested_warc = record(record(b"inner")).decode()
    rows = [
        (5, "http://a.example/", duplicate_html, "revisit", "-2"),
        (-2, "http://b.example/", duplicate_html, "response", None),
        (-2, "http://b.example/", duplicate_html, "response", None),
        (None, "http://c.example/", duplicate_html, "response", None),
        (6, None, small_html, "response", None),
        (
            7,
            "http://d.example/\r\nContent-Length: 0\r\n\r\n",
            small_html,
            "response",
            None,
        ),
        (8, "", None, "response", None),
        (9, "http://e.example/", "", "response", None),
        (10, "http://f.example/", nested_warc, "response", None),
        (11, "http://g.example/", generate_text(0, 200_000), "response", None),
    ]
    output_dir = str(tmp_path / "a folder")
    pages_df = with_conflicting_columns(
        frame(PAGES_SCHEMA, [row[:3] for row in rows])
    ).coalesce(3)
    files = write_warc(pages_df, output_dir, gzip_level).collect()
    assert len(files) > 1 and sum(file.n_records for file in files) == len(rows)

    records_df = restore_payloads(read_warc(spark, output_dir, split_bytes=400_000))
    id_columns = (
        header_field("warc_header", name) for name in (PAGE_ID, REFERS_TO_PAGE_ID)
    )
    assert_same_rows(
        records_df.select(*id_columns, "record_type", "payload").collect(),
        [
            (page_id and str(page_id), refers_to, record_type, (html or "").encode())
            for page_id, _, html, record_type, refers_to in rows
        ],
    )


def test_read_warc_ignores_records_embedded_in_payloads(spark, tmp_path):
    expected = []
    for file_name, encode in {
        "plain.warc": record,
        "packed.warc.gz": stored_member,
    }.items():
        embedded_records = encode(b"decoy") * 6
        # Without its last four bytes, a plain embedded record ends exactly at the next real record.
        payloads = [
            b"first",
            embedded_records,
            embedded_records[:-4],
            b"WARC/1.0\r\n\x1f\x8b\x08",
            b"",
            encode(embedded_records),
        ]
        (tmp_path / file_name).write_bytes(b"".join(map(encode, payloads)))
        expected += [
            (sum(map(len, map(encode, payloads[:i]))), payload)
            for i, payload in enumerate(payloads)
        ]
    (tmp_path / "empty.warc").touch()
    for split_bytes in (97, 1 << 20):
        records_df = read_warc(spark, str(tmp_path), split_bytes)
        assert collect_sorted_rows(records_df, "offset", "payload") == sorted(expected)


def test_read_warc_reports_offsets_of_corrupt_records(spark, tmp_path):
    valid_record = record(b"whole")
    (tmp_path / "cut.warc").write_bytes(
        valid_record + record(record(b"decoy") * 3)[:-20]
    )
    (tmp_path / "other.warc").write_bytes(b"not an archive" + valid_record)
    actual = collect_sorted_rows(
        read_warc(spark, str(tmp_path), 200), "offset", "damaged", "payload"
    )
    assert actual == [
        (0, False, b"whole"),
        (0, True, None),
        (len(valid_record), True, None),
    ]


def test_write_warc_handles_empty_input_and_rejects_reused_directory(
    spark, frame, tmp_path
):
    output_dir = str(tmp_path / "archives")
    assert write_warc(frame(PAGES_SCHEMA, []), output_dir).isEmpty()
    assert read_warc(spark, output_dir).isEmpty()
    with pytest.raises(ValueError, match="in use"):
        write_warc(frame(PAGES_SCHEMA, []), output_dir)
