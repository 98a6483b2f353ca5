"""The inbox of seller uploads: one row per file, each with its own format, delimiter and columns."""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    try_validate_utf8,
    unix_seconds,
    when,
    xxhash64,
)

from wishlake.functions.delimited import (
    detect_delimiter,
    is_well_quoted,
    split_fields,
    split_records,
    unquote,
)
from wishlake.functions.documents import get_members, unwrap_object, parse_wrapped_json
from wishlake.functions.records import csv_record, make_names_unique, loose_name
from wishlake.functions.times import from_epoch_seconds
from wishlake.lake.files import Folder
from wishlake.operators.columns import with_column_once

INBOX = "inbox"


def read_folder_as_inbox(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under ``path`` into the inbox table schema.

    The format comes from the file extension, the upload time from the modification time, and the seller from the
    top-level subdirectory, if any. The id hashes the path and modification time, so a replaced file gets a new id.
    """
    root_length = len(Folder(spark, path).absolute_uri().partition(":")[2].strip("/"))
    relative_path = substr(regexp_replace("path", "^[^/]*/+", ""), lit(root_length + 2))
    file_name = substring_index("path", "/", -1)
    return spark.read.load(path, format="binaryFile", recursiveFileLookup=True).select(
        xxhash64(relative_path, "modificationTime").alias("file_id"),
        file_name.alias("file_name"),
        regexp_replace(
            lower(substring_index(file_name, ".", -1)), r"^jsonl\z", "json"
        ).alias("file_format"),
        when(relative_path.contains("/"), substring_index(relative_path, "/", 1)).alias(
            "seller"
        ),
        from_epoch_seconds(unix_seconds("modificationTime")).alias("uploaded_at"),
        "content",
    )


def parse_file_records(
    files: DataFrame, delimiter: str | None = None, distinct_headers: bool = False
) -> DataFrame:
    """Parse each file's ``content`` into ``record_no``, ``raw``, ``record`` and ``reason``, keeping its other columns.

    CSV needs a header and RFC 4180 quoting; the delimiter defaults to the first comma, semicolon or tab. JSON has one
    object per line. Text must be UTF-8, with an optional BOM, and empty lines are skipped. A malformed record has a
    ``reason`` and a null ``record``. A rejected file yields one such row, with a null ``record_no``.
    ``distinct_headers`` normalizes CSV column names and makes them unique.
    """
    metadata_cols = files.drop("content").columns
    is_csv = col("file_format") == "csv"
    is_parquet = col("file_format") == "parquet"
    decoded = regexp_replace(
        try_validate_utf8(col("content").cast("string")), r"^\x{FEFF}", ""
    )
    text_df = (
        files.where(~is_parquet)
        .select(
            *metadata_cols,
            when(col("file_format").isin("csv", "json"), decoded).alias("text"),
        )
        .union(
            files.where(is_parquet).select(
                *metadata_cols, _parquet_to_json_lines("content")
            )
        )
    )
    text_df = with_column_once(text_df, "text", col("text")).withColumn(
        "delimiter", lit(delimiter) if delimiter else detect_delimiter("text")
    )
    file_error = (
        when(~col("file_format").isin("csv", "json", "parquet"), "unknown format")
        .when(isnull("text"), "undecodable file")
        .when(is_csv & ~is_well_quoted("text", col("delimiter")), "misquoted file")
    )
    records = when(is_csv, split_records("text")).otherwise(
        array_remove(split("text", r"\r?\n"), "")
    )
    split_df = with_column_once(
        text_df.withColumn("reason", file_error),
        "pieces",
        when(isnull("reason"), records),
    )
    names = when(
        is_csv, transform(split_fields(get("pieces", 0), col("delimiter")), unquote)
    )
    with_header = with_column_once(
        split_df, "header", transform(names, loose_name) if distinct_headers else names
    )
    with_header = (
        with_header.withColumn("header", make_names_unique("header"))
        if distinct_headers
        else with_header
    )

    # File sizes are heavily skewed, so rebalance records across partitions before the more expensive parsing.
    lines = (
        with_header.select(
            *metadata_cols,
            "reason",
            "delimiter",
            "header",
            posexplode_outer("pieces").alias("position", "raw"),
        )
        .withColumn("record_no", col("position") + when(is_csv, 0).otherwise(1))
        .where(isnotnull("reason") | (col("record_no") > 0))
        .hint("rebalance")
    )
    lines = with_column_once(
        lines, "fields", when(is_csv, split_fields("raw", col("delimiter")))
    )
    lines = with_column_once(
        lines, "enclosed", when(~is_csv, parse_wrapped_json("raw"))
    )
    record = when(is_csv, csv_record("header", "fields")).otherwise(
        get_members(unwrap_object("enclosed"))
    )
    record_error = when(
        isnull("record"),
        when(is_csv, "wrong number of fields").otherwise("not a JSON object"),
    )
    return with_column_once(lines, "record", record).select(
        *metadata_cols,
        "record_no",
        "raw",
        "record",
        coalesce("reason", record_error).alias("reason"),
    )


def _parquet_to_json_lines(content: Column | str) -> Column:
    """Convert Parquet bytes to JSON Lines, or null if unreadable. Uses Arrow, as Spark only reads Parquet from files."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def to_json_lines(data: pa.Buffer) -> str | None:
        try:
            table = pq.ParquetFile(pa.BufferReader(data)).read(use_threads=False)
            rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
        except (pa.ArrowException, OSError, ValueError):
            return None
        rows_json = json.dumps(
            [dict(zip(table.column_names, row, strict=True)) for row in rows],
            default=str,
        )
        return "\n".join(map(json.dumps, json.loads(rows_json, parse_constant=str)))

    @arrow_udf("string")
    def convert(files: pa.Array) -> pa.Array:
        return pa.array(
            [
                to_json_lines(file.as_buffer()) if file.is_valid else None
                for file in files
            ],
            pa.string(),
        )

    return convert(content)
