"""A content-addressed archive of WARC records.

An archive is a directory with two Parquet tables. ``payloads`` stores deduplicated payloads, keyed by SHA-256.
``heads`` stores the exact bytes that precede the payload in each record: the WARC header and any HTTP header.
Joining them reconstructs the original records, and each payload is verified against its content address on read.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from shoptrail.llm.joins import salted_join
from shoptrail.operators.skew import find_hot_keys, find_hot_keys_from_sizes
from shoptrail.sources.staging import Workspace, shuffles_freed

LINE_END = "\r\n"
RECORD_END = b"\r\n\r\n"
PAGE_ID_FIELD = "Source-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)

_HEAD_SCHEMA = "head binary, address binary"
_PAYLOAD_SCHEMA = "address binary, payload binary"
_RECORDS_PER_BATCH = 64
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_BLOCK = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


def archive_records(records: DataFrame, path: str) -> None:
    """Write records with binary ``head`` and ``payload`` columns to a new archive. A null payload means no payload."""
    heads = records.select("head", _content_address("payload").alias("address"))
    _write(heads, records.select("payload").dropna(), path)


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime = UNKNOWN_DATE,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new archive.

    The payload is the UTF-8 encoded HTML, with no length limit; null HTML gives an empty payload. Among pages with
    identical payloads of at least ``min_revisit_bytes``, the highest id becomes the response record and the rest
    become revisit records. A null URL becomes ``about:blank``, and control characters in URLs are percent-encoded.
    A page with a null id has no id field and sorts lowest. Rows are deduplicated on these three columns; other
    columns are ignored. Empty input produces an empty archive.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    page_payloads = pages.select(
        "page_id", col("url").cast("string"), payload.alias("payload")
    )
    page_metadata = page_payloads.select(
        "page_id",
        _encode_target_uri("url").alias("uri"),
        _content_address("payload").alias("address"),
        sha1("payload").alias("sha1"),
        length("payload").alias("size"),
    )
    with Workspace(pages.sparkSession) as workspace:
        index = workspace.store(page_metadata.distinct())
        page_key = struct("page_id", "uri")
        # Check for hash collisions: a SHA-256 collision goes undetected only if SHA-1 collides too.
        collision_check = assert_true(
            F.min("sha1") == F.max("sha1"), "two payloads have one address"
        ).isNull()
        groups = index.groupBy("address").agg(
            F.max(page_key).alias("original"),
            count("*").alias("pages"),
            collision_check,
        )
        duplicates = workspace.store(
            groups.toDF("address", "original", "pages", "sound").filter(
                "pages > 1 and sound"
            )
        )
        is_revisit = ~page_key.eqNullSafe(col("original")) & (
            col("size") >= min_revisit_bytes
        )
        joined = salted_join(
            index,
            duplicates,
            find_hot_keys_from_sizes(duplicates, "address", "pages"),
            page_key,
            "left",
        )
        classified = joined.withColumn("original", when(is_revisit, col("original")))
        response_address = when(col("original").isNull(), col("address"))
        heads = classified.select(
            _build_page_head(captured_at).alias("head"),
            response_address.alias("address"),
        )
        _write(heads, page_payloads.select("payload"), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all records as ``head``, ``payload`` (empty for revisits) and the full ``record``, in arbitrary order.

    Reading a payload fails if it is missing or its hash does not match its address. The join is salted so that
    heavily shared payloads do not cause skew.
    """
    heads = spark.read.schema(_HEAD_SCHEMA).parquet(f"{path}/heads")
    payloads = spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{path}/payloads")
    address = col("address")
    integrity_error = raise_error(
        concat(lit("missing or damaged payload "), F.hex(address))
    )
    verified_payload = when(
        _content_address("payload") == address, col("payload")
    ).otherwise(integrity_error)
    addressed_heads = heads.filter(address.isNotNull())
    joined = salted_join(
        addressed_heads,
        payloads,
        find_hot_keys(addressed_heads, "address", "head"),
        "head",
        "left",
    )
    with_payload = joined.select("head", verified_payload.alias("payload"))
    header_only = heads.filter(address.isNull()).select(
        "head", lit(b"").alias("payload")
    )
    return with_payload.unionByName(header_only).withColumn(
        "record", concat("head", "payload", lit(RECORD_END))
    )


def parse_page_captures(records: DataFrame) -> DataFrame:
    """Parse header metadata from :func:`archive_pages` records, computing size and digest from the payload."""
    head = col("head")
    return records.select(
        extract_header_field(head, PAGE_ID_FIELD).cast("long").alias("page_id"),
        extract_header_field(head, "WARC-Type").alias("record_type"),
        coalesce(
            extract_header_field(head, "WARC-Refers-To"),
            extract_header_field(head, "WARC-Record-ID"),
        ).alias("response_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("sha1"),
    )


def extract_header_field(head: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    pattern = rf"(?i)\A(?:[^\r\n]+\r\n)*?{re.escape(name)}:[ \t]*([^\r\n]*)"
    return nullif(regexp_extract(head.cast("string"), pattern, 1), lit(""))


def hex_to_base32(sha1_hex: Column | str) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 Base32. Every ten hex digits map to eight Base32 characters."""
    groups = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def write_warc_files(
    records: DataFrame, path: str, *, compression: str = "gzip"
) -> None:
    """Write ``head`` and ``payload`` as standard WARC files in a new directory, one file per task."""
    lines = records.select(concat("head", coalesce("payload", lit(b""))).cast("string"))
    lines.write.text(path, compression=compression, lineSep=RECORD_END.decode())


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``head`` and ``payload`` of each record in plain or gzipped WARC files. Fails on malformed files.

    Each task holds the raw bytes of one file in memory and decompresses them record by record.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (
            scalar.as_py() for batch in batches for scalar in batch["content"]
        ):
            stream = (
                gzip.open(io.BytesIO(content))
                if content.startswith(b"\x1f\x8b")
                else io.BytesIO(content)
            )
            for records in batched(_split_records(stream), _RECORDS_PER_BATCH):
                yield pa.record_batch(
                    [pa.array(column, pa.binary()) for column in zip(*records)],
                    ["head", "payload"],
                )

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, "head binary, payload binary")


def _split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        while (
            not header.endswith(RECORD_END)
            and header.startswith(b"WARC/")
            and (line := stream.readline())
        ):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(f"malformed WARC record at {header[:80]!r}")
        http_header, blank_line, _ = (
            block.partition(RECORD_END)
            if _HTTP_BLOCK.search(header)
            else (b"", b"", b"")
        )
        payload_offset = len(http_header) + len(blank_line)
        yield header + block[:payload_offset], block[payload_offset:]


def _content_address(payload_col: str) -> Column:
    return unhex(sha2(payload_col, 256))


def _write(heads: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write payloads before heads to avoid dangling references. Deduplication starts map-side, before the shuffle."""
    deduplicated = payloads.select(
        _content_address("payload").alias("address"), "payload"
    ).dropDuplicates(["address"])
    with shuffles_freed(heads.sparkSession):
        deduplicated.write.parquet(f"{path}/payloads", compression="zstd")
        heads.write.parquet(f"{path}/heads", compression="zstd")


def _encode_target_uri(url_col: str) -> Column:
    """Percent-encode spaces and control characters so that the URL cannot terminate its header line."""

    def percent_encode(character: Column) -> Column:
        escape_sequence = concat(lit("%"), F.hex(character))
        return when(character.rlike(r"[\x00-\x20\x7f]"), escape_sequence).otherwise(
            character
        )

    url = coalesce(nullif(col(url_col), lit("")), lit("about:blank"))
    encoded_url = array_join(transform(split(url, ""), percent_encode), "")
    return when(url.rlike(r"[\x00-\x20\x7f]"), encoded_url).otherwise(url)


def _build_record_id(page_id: Column, uri: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    digest = sha2(concat_ws(" ", page_id.cast("string"), uri, F.hex("address")), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def _build_header(start_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header from the start line, the non-null fields and a terminating blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(LINE_END, lit(start_line), *lines, lit(LINE_END))


def _build_page_head(captured_at: datetime) -> Column:
    original = col("original")
    size = col("size").cast("long")
    is_revisit = original.isNotNull()
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": lit("text/html; charset=utf-8"), "Content-Length": size},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(col("page_id"), col("uri")),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), hex_to_base32("sha1")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _build_record_id(original["page_id"], original["uri"])
        ),
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(size),
    }
    return concat(_build_header("WARC/1.1", fields), http_header).cast("binary")
