"""Tests that the archive deduplicates payloads and round-trips records byte for byte. All pages are synthetic."""

import base64
import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.llm.warc import (
    archive_pages,
    archive_records,
    parse_page_captures,
    read_archive,
    read_warc_files,
    write_warc_files,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"
FAKE_RECORD_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
ROWS = [
    (1, "http://a.example/", "<p>same</p>"),
    (7, "http://b.example/ü x\r\nWARC-Type: forged\0", "<p>same</p>"),
    (None, "", "<p>same</p>"),
    (2, None, None),
    (3, "http://c.example/", ""),
    (4, "http://d.example/", FAKE_RECORD_PAYLOAD),
    (5, "http://e.example/", "long " * 1_000_000),
]


def parse_warc_record(record):
    header, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (
        version == "WARC/1.1"
        and len(fields) == len(lines)
        and rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    )
    return fields, rest[:-4].partition(b"\r\n\r\n")[2]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive") / "pages")
    archive_pages(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, ROWS + ROWS[:2])), path
    )
    return path


def test_records_are_well_formed_and_revisits_reference_max_page_id(spark, archive):
    parsed = [
        parse_warc_record(record)
        for (record,) in collect_rows(read_archive(spark, archive).select("record"))
    ]
    records = {
        fields.get("Source-Page-ID", "None"): (fields, payload)
        for fields, payload in parsed
    }
    assert (
        len(parsed)
        == len({fields["WARC-Record-ID"] for fields, _ in parsed})
        == len(ROWS)
    )
    for page_id, _, html in ROWS:
        (fields, payload), body = records[str(page_id)], (html or "").encode()
        assert (
            fields["WARC-Payload-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        )
        if original_id := {1: "7", None: "7", 2: "3"}.get(page_id):
            assert (fields["WARC-Type"], payload) == ("revisit", b"")
            assert fields["WARC-Refers-To"] == records[original_id][0]["WARC-Record-ID"]
        else:
            assert (fields["WARC-Type"], payload) == ("response", body)
    assert (
        records["7"][0]["WARC-Target-URI"]
        == "http://b.example/ü%20x%0D%0AWARC-Type:%20forged%00"
    )


def test_payloads_are_deduplicated_by_sha256(archive):
    payload_rows = pq.read_table(f"{archive}/payloads").to_pylist()
    assert len(payload_rows) == 4 and all(
        row["address"] == hashlib.sha256(row["payload"]).digest()
        for row in payload_rows
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_through_warc_files(spark, archive, tmp_path, compression):
    records_df = read_archive(spark, archive)
    write_warc_files(records_df, f"{tmp_path}/files", compression=compression)
    assert_rows_equal(
        read_warc_files(spark, f"{tmp_path}/files"),
        collect_rows(records_df.drop("record")),
    )


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    def build_record(content_type, block):
        header = (
            b"WARC/1.0\r\nX-Odd:  kept \xff\r\ncontent-type:%b\r\ncontent-length:%d"
            % (content_type, len(block))
        )
        return header + b"\r\n\r\n" + block + b"\r\n\r\n"

    image = bytes(range(256))
    blocks = {
        b"image/png": image,
        b"application/http": b"HTTP/1.0 200\r\n\r\n" + image,
        b"text/plain": b"",
    }
    originals = [build_record(*block) for block in blocks.items()]
    (tmp_path / "crawl.warc").write_bytes(b"".join(originals))
    archive_records(
        read_warc_files(spark, f"{tmp_path}/crawl.warc"), f"{tmp_path}/archive"
    )
    restored_df = read_archive(spark, f"{tmp_path}/archive")
    assert_rows_equal(restored_df.select("record"), zip(originals))
    assert pq.read_table(f"{tmp_path}/archive/payloads").num_rows == 2
    write_warc_files(
        restored_df.coalesce(1).sortWithinPartitions("record"),
        f"{tmp_path}/out",
        compression="none",
    )
    assert next(Path(tmp_path, "out").glob("part-*")).read_bytes() == b"".join(
        sorted(originals)
    )


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort")
    with pytest.raises(Exception, match="malformed WARC record"):
        read_warc_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("payload", ["binary('changed')", "binary(NULL)"])
def test_corrupt_or_missing_payload_raises(spark, archive, tmp_path, payload):
    (tmp_path / "heads").symlink_to(f"{archive}/heads")
    corrupt_df = spark.read.parquet(f"{archive}/payloads").selectExpr(
        "address", f"{payload} AS payload"
    )
    corrupt_df.dropna().write.parquet(f"{tmp_path}/payloads")
    with pytest.raises(Exception, match="missing or damaged payload"):
        read_archive(spark, str(tmp_path)).collect()


@pytest.mark.usefixtures("as_if_large")
def test_handles_skewed_payload_distribution(spark, tmp_path):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(page_id, "u", "abc" if page_id % 2 else "ab") for page_id in range(200)],
    )
    archive_pages(pages_df, f"{tmp_path}/archive", min_revisit_bytes=3)
    captures_df = parse_page_captures(read_archive(spark, f"{tmp_path}/archive")).drop(
        "response_id", "sha1"
    )
    expected = [
        (page_id, "revisit", 0) if page_id % 2 else (page_id, "response", 2)
        for page_id in range(199)
    ]
    assert_rows_equal(captures_df, [*expected, (199, "response", 3)])


def test_payloads_below_min_revisit_bytes_are_all_responses(spark, tmp_path):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    archive_pages(pages_df, f"{tmp_path}/archive", min_revisit_bytes=3)
    captures_df = parse_page_captures(read_archive(spark, f"{tmp_path}/archive")).drop(
        "response_id", "sha1"
    )
    assert_rows_equal(
        captures_df,
        [(1, "response", 2), (2, "response", 2), (3, "revisit", 0), (4, "response", 3)],
    )
