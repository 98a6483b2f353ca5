"""Read and write web archives in the WARC 1.1 format (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    lit,
    nullif,
    sha2,
    struct,
    translate,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wishlake.llm.batches import CHUNK_BYTES, utf8
from wishlake.operators.joins import lookup_join
from wishlake.scratch import Workspace

PLACEHOLDER_URL = "about:blank"
# Schema of a record's metadata, excluding the payload.
CAPTURE_FIELDS = (
    "url string, captured_at string, record_type string, record_id string, status int, page_id long, refers_to long,"
    " payload_bytes long, payload_digest string, file string, offset long, length long"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_INFLATE_CHUNK_BYTES = 2**13


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or contains data other than valid WARC records."""


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: Column | datetime,
    min_revisit_bytes: int = 0,
    records_per_file: int = 50_000,
) -> None:
    """Write one record per ``page_id``, ``url`` and ``html`` row to ``.warc.gz`` files in the new directory ``path``.

    ``captured_at`` is a naive UTC timestamp or a column of them. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the lowest ID is written as a response record, and the others as revisit records that
    reference it and omit the payload.

    A null ``html`` defaults to an empty payload, a null ``url`` to ``about:blank`` and a null timestamp to the Unix
    epoch. Null IDs sort last. Ties on ID are broken by earliest capture, and duplicate rows produce duplicate records.
    """
    capture_time = (
        lit(captured_at.isoformat())
        if isinstance(captured_at, datetime)
        else captured_at
    )
    timestamp_str = coalesce(
        capture_time.cast("timestamp_ntz").cast("string").substr(1, 19),
        lit("1970-01-01 00:00:00"),
    )
    capture = struct(
        col("page_id").isNull().alias("unnumbered"),
        col("page_id").cast("long").alias("page_id"),
        concat(translate(timestamp_str, " ", "T"), lit("Z")).alias("date"),
        coalesce(
            nullif(col("url").cast("string"), lit("")), lit(PLACEHOLDER_URL)
        ).alias("url"),
    )
    captures = pages.select(capture.alias("capture"), utf8("html").alias("payload"))
    captures = captures.withColumn("content", unhex(sha2("payload", 256)))
    grouped_by_hash = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = grouped_by_hash.agg(
        F.min("capture").alias("original"), count("*").alias("copies")
    ).where("copies > 1")

    @arrow_udf("binary")
    def encode_records_udf(
        capture_batch: pa.Array, originals: pa.Array, payloads: pa.Array
    ) -> pa.Array:
        rows = zip(
            capture_batch.to_pylist(), originals.to_pylist(), payloads, strict=True
        )
        return pa.array(
            [
                _encode_record_line(build_record(current, original, payload.as_py()))
                for current, original, payload in rows
            ],
            "binary",
        )

    with Workspace(pages.sparkSession, "archives") as workspace:
        with_originals = lookup_join(
            captures,
            workspace.stash(duplicates.drop("copies"), "originals"),
            "content",
            "left",
        )
        lines = with_originals.select(
            encode_records_udf("capture", "original", "payload").cast("string")
        )
        lines.write.options(
            lineSep="\0", maxRecordsPerFile=records_per_file, compression="none"
        ).text(path)
    _rename_archives(pages.sparkSession, path)


def build_record(
    capture: Mapping[str, Any], original: Mapping[str, Any] | None, payload: bytes
) -> bytes:
    """Build a response record, or a revisit record if ``original`` is a different capture."""
    is_revisit = original is not None and original != capture
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture, payload),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": escape_url(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Page-ID": capture["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, payload),
            "WARC-Refers-To-Target-URI": escape_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def escape_url(url: str) -> str:
    """Percent-encode whitespace and control characters, which would break a header or an index line."""
    return re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)


def _record_id(capture: Mapping[str, Any], payload: bytes) -> str:
    name = (
        f"{capture['url']} {capture['date']} {capture['page_id']} {zlib.crc32(payload)}"
    )
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_record_line(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which Spark's text writer restores as the line separator.

    Using the text writer gives archives Spark's commit protocol on any file system. The trailing byte is the most
    significant byte of the record length and is nonzero for records of 16 MB or more, so an empty gzip member is
    appended to those.
    """
    compressed = zlib.compress(record, 3, _GZIP_WBITS)
    return (
        compressed + zlib.compress(b"", 3, _GZIP_WBITS)
        if compressed[-1]
        else compressed
    )[:-1]


def _rename_archives(spark: SparkSession, path: str) -> None:
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    fs = path_class(path).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    for status in fs.listStatus(path_class(path)):
        name = status.getPath().getName()
        if name.endswith(".txt") and not fs.rename(
            status.getPath(), path_class(path, f"{name[:-4]}.warc.gz")
        ):
            raise OSError(f"Could not rename {name} in {path}")


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read ``.warc`` and ``.warc.gz`` files as ``path`` and ``content``. Each file is limited to 2 GB."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(path).select("path", "content")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all archive records under ``path`` as ``CAPTURE_FIELDS`` plus ``payload``, which is null for revisits."""
    schema = StructType.fromDDL(f"{CAPTURE_FIELDS}, payload binary")
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_path, content in iter_files(batches):
            for capture, payload in parse_archive(file_path, content):
                rows.append(capture | {"payload": payload})
                buffered_bytes += capture["length"] + len(payload or b"")
                if buffered_bytes > CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return read_archive_files(spark, path).mapInArrow(parse_partition, schema)


def iter_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for file_path, content in zip(batch["path"], batch["content"], strict=True):
            yield file_path.as_py(), content.as_py()


def parse_archive(
    file_path: str, content: bytes
) -> Iterator[tuple[dict[str, Any], bytes | None]]:
    """Yield each record's metadata and payload. ``offset`` and ``length`` locate the record or its gzip member."""
    try:
        if content.startswith(b"\x1f\x8b"):
            for offset, length, data in _iter_gzip_members(content):
                for _, _, header, block in _iter_records(data):
                    yield _parse_capture(header, block, file_path, offset, length)
        else:
            for offset, length, header, block in _iter_records(content):
                yield _parse_capture(header, block, file_path, offset, length)
    except (ValueError, KeyError, zlib.error) as error:
        raise CorruptArchiveError(f"{file_path} is damaged: {error!r}") from error


def _iter_gzip_members(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    view, end = memoryview(content), 0
    while end < len(content):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        start = end
        while not decompressor.eof:
            if end >= len(content):
                raise ValueError(f"the member at byte {start} is cut off")
            parts.append(
                decompressor.decompress(view[end : end + _INFLATE_CHUNK_BYTES])
            )
            end = min(end + _INFLATE_CHUNK_BYTES, len(content))
        end -= len(decompressor.unused_data)
        yield start, end - start, b"".join(parts)


def _iter_records(data: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    start = 0
    while start < len(data):
        body_start = data.index(_BLANK_LINE, start) + len(_BLANK_LINE)
        version, header = _fields(data[start:body_start])
        end = body_start + int(header["content-length"])
        if (
            not version.startswith("WARC/")
            or end < body_start
            or not data.startswith(_BLANK_LINE, end)
        ):
            raise ValueError(f"no whole record at byte {start}")
        yield start, end + len(_BLANK_LINE) - start, header, data[body_start:end]
        start = end + len(_BLANK_LINE)


def _fields(raw_header: bytes) -> tuple[str, dict[str, str]]:
    """Parse a WARC or HTTP header into its start line and a dict of fields keyed by lowercase name."""
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")
    ).split("\r\n")
    return start_line, {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_capture(
    header: Mapping[str, str], block: bytes, file_path: str, offset: int, length: int
) -> tuple[dict[str, Any], bytes | None]:
    status_line, http_headers, payload = "", {}, block
    if header.get("content-type", "").startswith("application/http"):
        raw_header, _, payload = block.partition(_BLANK_LINE)
        status_line, http_headers = _fields(raw_header)
    if header["warc-type"] == "revisit":
        declared_digest = (
            header.get("warc-payload-digest", "").partition(":")[2] or None
        )
        payload = None
        size = _parse_int(http_headers.get("content-length"))
        digest = declared_digest
    else:
        size, digest = len(payload), sha1_base32(payload)
    status_match = re.match(r"HTTP/\S+ (\d{3})", status_line)
    capture = {
        "url": header.get("warc-target-uri"),
        "captured_at": header["warc-date"],
        "record_type": header["warc-type"],
        "record_id": header["warc-record-id"],
        "status": status_match and int(status_match[1]),
        "page_id": _parse_int(header.get("page-id")),
        "refers_to": _parse_int(header.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "file": file_path,
        "offset": offset,
        "length": length,
    }
    return capture, payload


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None
