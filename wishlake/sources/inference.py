"""Schema inference and ingestion for sources that have no declared schema.

Spark's built-in inference falls back to string on a single mismatched value, which in dirty data affects every column.
This module profiles all values and assigns each column the type that nearly all of them match. No data is lost:
mismatched values are preserved as JSON in the row's additional properties column.

Every field becomes a column, regardless of table width and even if it is always empty. Nested objects are flattened
into their parent, and arrays are exploded into child tables, to any depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_filter,
    posexplode,
    regexp_extract,
    size,
    to_json,
    transform,
    transform_values,
    when,
)

from wishlake.datasets import create_lake_from_folder
from wishlake.functions.delimited import split_fields, unquote
from wishlake.functions.documents import get_members, as_array
from wishlake.functions.records import (
    to_typed_cells,
    csv_record,
    make_names_unique,
    field,
    has_objects,
    loose_name,
    flatten_objects,
    to_source_text,
    key_by_json_pointer,
)
from wishlake.lake import BRONZE, QUARANTINE, STAGING, Lake
from wishlake.operators.columns import SchemaError, with_column_once
from wishlake.scratch import Workspace
from wishlake.sources.bronze import (
    BATCH_ID,
    DELIVERY_ID,
    EMITTED_AT,
    ADDITIONAL_PROPERTIES,
    add_ingestion_columns,
)
from wishlake.sources.documents import parse_all_members, read_exports
from wishlake.sources.inbox import INBOX, parse_file_records
from wishlake.sources.uploads import UPLOADS, split_upload_lines

# Minimum fraction of a field's values that must match a type for it to be inferred.
MIN_TYPE_MATCH_RATIO = 0.9

# Maximum number of distinct fields; exceeding it raises a SchemaError.
SCHEMA_FIELDS = 100_000

_ARRAY = "array"

# Candidate column types, narrowest first, with the value kinds each accepts. ``string`` accepts every kind.
_COMPATIBLE_KINDS = {
    "boolean": ["boolean"],
    "bigint": ["bigint", "long bigint"],
    "double": ["bigint", "double"],
    "date": ["date"],
    "timestamp_ntz": ["date", "timestamp_ntz"],
    _ARRAY: [_ARRAY],
}

_DESCRIPTION_SCHEMA = pa.schema(
    dict.fromkeys(
        ["table_name", "column_name", "source_field", "data_type"], pa.string()
    )
    | dict.fromkeys(["table_rows", "filled", "stray"], pa.int64())
)


@dataclass(frozen=True)
class InferredColumn:
    """A column, its source field, and its counts of type-matching (``filled``) and mismatched (``stray``) values."""

    name: str
    field: str
    data_type: str
    table_rows: int
    filled: int
    stray: int


Schemas = dict[str, list[InferredColumn]]


def onboard_uploads(lake: Lake, name: str) -> Schemas:
    """Ingest all uploaded CSV files into a bronze table, matching columns by each file's own header."""
    first_line = regexp_extract("csv_text", r"^\x{FEFF}?([^\r\n]*)", 1)
    uploads = (
        lake.table(STAGING, UPLOADS)
        .read()
        .withColumn("header", transform(split_fields(first_line), unquote))
    )
    with_headers = uploads.select(
        "upload_id",
        "uploaded_at",
        "csv_text",
        make_names_unique("header").alias("header"),
    )
    with_fields = with_column_once(
        split_upload_lines(with_headers), "fields", split_fields("line")
    )
    lines = with_fields.withColumn("record", csv_record("header", "fields")).drop(
        "header", "fields"
    )
    with_metadata = add_ingestion_columns(lines, col("upload_id"), col("uploaded_at"))
    return _onboard(lake, name, with_metadata, "line", ["upload_id", "line_no"])


def onboard_documents(lake: Lake, name: str) -> Schemas:
    """Ingest all staged JSON documents into a bronze table, with a child table for each array field."""
    parsed = parse_all_members(read_exports(lake))
    lines = parsed.withColumn(
        "record", key_by_json_pointer(get_members("document"))
    ).drop("document")
    return _onboard(
        lake,
        name,
        add_ingestion_columns(lines, col("batch_id"), col("exported_at")),
        "body",
        ["line_id"],
    )


def onboard_files(
    lake: Lake, name: str, files: DataFrame, delimiter: str | None = None
) -> Schemas:
    """Ingest inbox files, in any mix of CSV, JSON and Parquet, into one bronze table and its child tables.

    Top-level names that differ only in ASCII case or surrounding spaces are treated as the same field.
    """
    records = parse_file_records(
        files.select("file_id", "file_format", "uploaded_at", "content"),
        delimiter,
        True,
    )
    normalized = transform(
        "record", lambda entry: field(loose_name(entry["key"]), entry["value"])
    )
    lines = add_ingestion_columns(
        records.withColumn("record", key_by_json_pointer(normalized)),
        col("file_id"),
        col("uploaded_at"),
    )
    return _onboard(lake, name, lines, "raw", ["file_id", "record_no"])


def _onboard(
    lake: Lake, name: str, lines: DataFrame, raw_column: str, keys: list[str]
) -> Schemas:
    """Quarantine lines with a null ``record``, preserving their raw text, and write the rest to bronze."""
    with Workspace(lake.spark, "onboarding") as workspace:
        parsed = with_column_once(lines, "record", col("record"))
        lines = workspace.stash(
            parsed.withColumn(raw_column, when(isnull("record"), col(raw_column))),
            "lines",
        )
        lake.table(QUARANTINE, name).overwrite(
            lines.where(isnull("record")).drop("record", BATCH_ID, EMITTED_AT)
        )
        records = lines.where(isnotnull("record")).select(
            *keys, BATCH_ID, EMITTED_AT, "record"
        )
        return _publish_records(lake, name, records, keys[-1:], workspace)


def infer_columns(records: DataFrame) -> list[InferredColumn]:
    """Infer column names and types from one aggregation over the ``record`` cells, most populated column first."""
    cells = records.select(explode("record").alias("field", "cell"))
    match_counts = [
        count_if(_matches_type(col("cell"), data_type)).alias(data_type)
        for data_type in _COMPATIBLE_KINDS
    ]
    profile = cells.groupBy("field").agg(
        count("cell.value").alias("string"), *match_counts
    )
    # Data keyed by IDs has no fixed schema, so reject it before collecting all of its keys to the driver.
    if len(fields := profile.take(SCHEMA_FIELDS + 1)) > SCHEMA_FIELDS:
        raise SchemaError(
            f"The records have over {SCHEMA_FIELDS} different fields; they are a map and not a table"
        )
    parent_paths = {
        row.field[:end]
        for row in fields
        for end, character in enumerate(row.field)
        if character == "/"
    }
    leaf_fields = [row for row in fields if row.string or row.field not in parent_paths]
    leaf_fields.sort(key=lambda row: (-row.string, row.field))
    names = _normalize_column_names(
        (row.field for row in leaf_fields),
        taken=[*records.columns, DELIVERY_ID, ADDITIONAL_PROPERTIES],
    )
    row_count = records.count()
    types = map(_infer_type, leaf_fields)
    return [
        InferredColumn(
            name,
            row.field,
            data_type,
            row_count,
            row[data_type],
            row.string - row[data_type],
        )
        for row, name, data_type in zip(leaf_fields, names, types, strict=True)
    ]


def apply_columns(records: DataFrame, columns: Sequence[InferredColumn]) -> DataFrame:
    """Replace ``record`` with typed columns and additional properties. Arrays are skipped; they go to child tables."""
    fields_by_type = defaultdict(list)
    for column in columns:
        fields_by_type[column.data_type].append(column.field)

    def matches_schema(name: Column, cell: Column) -> Column:
        checks = (
            name.isin(fields) & _matches_type(cell, data_type)
            for data_type, fields in fields_by_type.items()
        )
        return reduce(or_, checks, lit(False))

    def build_text_map(matching: bool) -> Column:
        non_null = map_filter("record", lambda _, cell: cell["value"].isNotNull())
        selected = map_filter(
            non_null, lambda name, cell: matches_schema(name, cell) == matching
        )
        return transform_values(selected, lambda _, cell: to_source_text(cell["value"]))

    classified = with_column_once(
        with_column_once(records, "_fitting", build_text_map(True)),
        "_strays",
        build_text_map(False),
    )
    values = {
        column.name: col("_fitting")[column.field].cast(column.data_type)
        for column in columns
        if column.data_type != _ARRAY
    }
    values[ADDITIONAL_PROPERTIES] = when(size("_strays") > 0, to_json("_strays"))
    return classified.select(
        *records.drop("record").columns,
        *(value.alias(name) for name, value in values.items()),
    )


def _publish_records(
    lake: Lake,
    name: str,
    records: DataFrame,
    id_columns: list[str],
    workspace: Workspace,
) -> Schemas:
    while not records.where(has_objects("record")).isEmpty():
        records = workspace.stash(
            records.withColumn("record", flatten_objects("record")), "opened"
        )
    records = workspace.stash(
        records.withColumn("record", to_typed_cells("record")), "cells"
    )
    columns = infer_columns(records)
    rows = add_ingestion_columns(
        apply_columns(records, columns), col(BATCH_ID), col(EMITTED_AT), id_columns
    )
    lake.table(BRONZE, name).overwrite(rows)
    schemas = {name: [column for column in columns if column.data_type != _ARRAY]}
    for array in (column for column in columns if column.data_type == _ARRAY):
        elements = as_array(col("record")[array.field]["value"])
        (position,) = _normalize_column_names(
            [f"{array.name}_no"], taken=records.columns
        )
        children = records.select(
            *records.drop("record").columns,
            posexplode(elements).alias(position, "record"),
        )
        record = F.array(field(lit(""), col("record")))
        children = children.withColumns({position: col(position) + 1, "record": record})
        schemas |= _publish_records(
            lake, f"{name}__{array.name}", children, [*id_columns, position], workspace
        )
    return schemas


def _matches_type(cell: Column, data_type: str) -> Column:
    if data_type == "string":
        return lit(True)
    return cell["kind"].isin(_COMPATIBLE_KINDS[data_type]).eqNullSafe(True)


def _infer_type(profile: Row) -> str:
    best_type = max(_COMPATIBLE_KINDS, key=lambda data_type: profile[data_type])
    return (
        best_type
        if profile[best_type] >= MIN_TYPE_MATCH_RATIO * profile.string > 0
        else "string"
    )


def _normalize_column_names(fields: Iterable[str], taken: Iterable[str]) -> list[str]:
    """Return unique lowercase column names that need no quoting."""
    used_names, names = set(taken), []
    for field in fields:
        name = base_name = (
            re.sub(r"[^a-z0-9]+", "_", field.lower()).strip("_") or "value"
        )
        suffix = 1
        while name in used_names or name.isdigit():
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        names.append(name)
    return names


def describe_onboarded(lake: Lake, schemas: Schemas) -> DataFrame:
    """Return one row per inferred column, with its counts of type-matching and mismatched values."""
    rows = (
        (table, *astuple(column))
        for table, columns in schemas.items()
        for column in columns
    )
    column_stats = [
        dict(zip(_DESCRIPTION_SCHEMA.names, row, strict=True)) for row in rows
    ]
    return lake.spark.createDataFrame(
        pa.Table.from_pylist(column_stats, _DESCRIPTION_SCHEMA)
    )


def ingest_unknown_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploads and staged documents using schema inference, and describe the inferred columns."""
    lake = create_lake_from_folder(
        spark, data_dir, "uploaded_files", "staged_documents"
    )
    return describe_onboarded(
        lake, onboard_uploads(lake, "sheets") | onboard_documents(lake, "documents")
    )


def onboard_inbox(
    spark: SparkSession, data_dir: str, folders: Sequence[str] = ("shipments", "specs")
) -> DataFrame:
    """Ingest the deeply nested shipments and very wide specifications from the inbox, and describe the tables."""
    lake = create_lake_from_folder(spark, data_dir, "inbox_files")
    files = lake.table(STAGING, INBOX).read()
    schemas = {}
    for folder in folders:
        schemas |= onboard_files(lake, folder, files.where(col("folder") == folder))
    return describe_onboarded(lake, schemas)
