"""Load CSV, JSON and Parquet files from any file system into bronze using an explicit schema."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from wishlake.functions.delimited import (
    detect_delimiter,
    is_blank,
    parse_field,
    split_fields,
    unquote,
)
from wishlake.functions.documents import unwrap_object, parse_wrapped_json
from wishlake.functions.records import loose_name
from wishlake.lake import BRONZE, QUARANTINE, Lake
from wishlake.operators.columns import quoted, with_column_once
from wishlake.operators.joins import lookup_join
from wishlake.scratch import stash
from wishlake.sources.bronze import land_batch
from wishlake.sources.uploads import flatten_record

FILE_FORMATS = ("csv", "json", "parquet")


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    delimiter: str | None = None,
) -> DataFrame:
    """Read the files under ``path``, returning ``source_file``, the ``schema`` columns and ``corrupt_line``.

    Malformed records keep only their raw text, and blank lines are skipped. Large files can be split across tasks.

    The first record of a CSV file is its header. Columns are matched by name, ignoring ASCII case and surrounding
    spaces; missing columns are null and extra columns are ignored. If a header matches no ``schema`` column, all
    records in that file are corrupt. ``delimiter`` defaults to the first comma, semicolon or tab in each header.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; choose from {', '.join(FILE_FORMATS)}"
        )
    source_file = col("_metadata.file_path").alias("source_file")
    if file_format == "parquet":
        df = spark.read.schema(schema).parquet(path)
        return df.select(
            source_file,
            *map(quoted, schema.names),
            lit(None).cast("string").alias("corrupt_line"),
        )
    if file_format == "json":
        lines = spark.read.text(path).select(source_file, col("value").alias("line"))
        return _parse_json_lines(lines.where(~is_blank("line")), schema)
    # Preserve carriage returns, since they may be part of a quoted field.
    pos = struct(
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("row"),
    )
    lines = spark.read.text(path, lineSep="\n").select(
        source_file, pos.alias("place"), col("value").alias("line")
    )
    return _parse_csv_records(
        _merge_multiline_records(_count_odd_quote_lines(lines)), schema, delimiter
    )


def land_files(
    lake: Lake,
    name: str,
    path: str,
    file_format: str,
    schema: StructType,
    batch_id: int,
    emitted_at: datetime,
    delimiter: str | None = None,
) -> bool:
    """Load files as one bronze batch and quarantine corrupt records. Return False if the batch was already loaded."""
    bronze = lake.table(BRONZE, name)
    if bronze.has_batch(batch_id):
        return False
    records = stash(
        read_files(lake.spark, path, file_format, schema, delimiter), "records"
    )
    corrupt = records.where(isnotnull("corrupt_line")).select(
        "source_file", "corrupt_line"
    )
    land_batch(corrupt, lake.table(QUARANTINE, name), batch_id, emitted_at)
    return land_batch(
        records.where(isnull("corrupt_line")).drop("corrupt_line"),
        bronze,
        batch_id,
        emitted_at,
    )


def _count_odd_quote_lines(df: DataFrame) -> DataFrame:
    """Add ``odd`` (1 if the line has an odd number of quotes) and ``odd_before`` (its sum over a file's prior lines).

    Each task reads a file block in order and keeps a running count, so only one total per block is shuffled.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    @arrow_udf("long")
    def exclusive_cumsum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for batch in batches:
            values = batch.to_numpy()
            yield pa.array(total + values.cumsum() - values)
            total += values.sum()

    quote_parity = (length("line") - length(replace("line", lit('"')))).cast("long") % 2
    counted = df.withColumn("odd", quote_parity).withColumn(
        "in_task", exclusive_cumsum.asNondeterministic()("odd")
    )
    lines = stash(counted, "lines").withColumn(
        "block", struct("source_file", "place.start")
    )
    blocks = lines.groupBy("block").agg(
        F.sum("odd").alias("odd"), F.min("in_task").alias("at_start")
    )
    prior_total = F.sum("odd").over(
        Window.partitionBy("block.source_file").orderBy("block.start")
    ) - col("odd")
    block_offsets = stash(
        blocks.select("block", (prior_total - col("at_start")).alias("shift")), "blocks"
    )
    odd_before = (col("in_task") + col("shift")).alias("odd_before")
    return lookup_join(lines, block_offsets, "block").select(
        *df.columns, "odd", odd_before
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into one row per CSV record.

    A line continues a record if an odd number of quotes precede it in its file. Only lines of multiline records are
    shuffled. An unbalanced quote causes unrelated lines to be merged; they are quarantined intact.
    """
    is_single_line = (col("odd") == 0) & (col("odd_before") % 2 == 0)
    # Lines with an odd quote count come in pairs: one opens a record and the next closes it.
    fragments = lines.where(~is_single_line).withColumn(
        "pair", expr("odd_before div 2")
    )
    multiline_records = fragments.groupBy("source_file", "pair").agg(
        F.min("place").alias("place"),
        array_join(
            sort_array(collect_list(struct("place", "line")))["line"], "\n"
        ).alias("line"),
    )
    single_line_records = lines.where(is_single_line).drop("odd", "odd_before")
    records = single_line_records.unionByName(
        stash(multiline_records.drop("pair"), "joined")
    )
    return records.withColumn("line", regexp_replace("line", r"\r\z", "")).where(
        ~col("line").rlike(r"^ *\z")
    )


def _get_first_records(records: DataFrame) -> DataFrame:
    """Return the first record of each file. Looks it up by row id, as a min over whole records would sort them all."""
    per_block = records.groupBy("source_file", "place.start").agg(
        F.min("place.row").alias("row")
    )
    per_file = (
        per_block.groupBy("source_file")
        .agg(min_by("row", "start").alias("row"))
        .select("row")
    )
    return lookup_join(
        records.select("*", "place.row"), stash(per_file, "firsts"), "row", "left_semi"
    ).drop("row")


def _parse_csv_records(
    records: DataFrame, schema: StructType, delimiter: str | None
) -> DataFrame:
    raw_headers = _get_first_records(records).select(
        "source_file", struct("place", "line").alias("header")
    )
    names = transform(
        split_fields("header.line", col("delimiter")),
        lambda name: loose_name(unquote(name)),
    )
    pos_from_end = array(
        *(
            array_position(reverse("names"), loose_name(lit(name)))
            for name in schema.names
        )
    )
    headers = (
        raw_headers.withColumn(
            "delimiter",
            lit(delimiter) if delimiter else detect_delimiter("header.line"),
        )
        .withColumn("names", names)
        .select("source_file", "delimiter", "header.place", size("names"), pos_from_end)
        .toDF("source_file", "delimiter", "header", "width", "from_end")
    )
    has_header = coalesce(array_max("from_end") > 0, lit(False))
    df = lookup_join(records, stash(headers, "headers"), "source_file").where(
        expr("place != header") | ~has_header
    )
    with_fields = with_column_once(df, "fields", split_fields("line", col("delimiter")))
    raw_fields = (
        get("fields", (col("width") - get("from_end", i)).cast("int"))
        for i in range(len(schema))
    )
    unquoted_fields = array(*map(_parse_text_field, schema, raw_fields))
    values = [
        parse_field(get("texts", i), field.dataType, full_range=True)
        for i, field in enumerate(schema)
    ]
    type_checks = (
        get("texts", i).isNull() | value.isNotNull() for i, value in enumerate(values)
    )
    is_valid = reduce(
        and_, type_checks, has_header & (array_size("fields") == col("width"))
    )
    record = when(
        is_valid,
        struct(
            *(
                value.alias(name)
                for value, name in zip(values, schema.names, strict=True)
            )
        ),
    )
    parsed = with_column_once(
        with_column_once(with_fields, "texts", unquoted_fields), "record", record
    )
    return flatten_record(parsed.select("source_file", "line", "record"))


def _parse_text_field(column: StructField, field: Column) -> Column:
    """Unquote a CSV field. As in exports, string columns read a quoted empty field as "" and a bare one as null."""
    is_string = isinstance(column.dataType, StringType)
    return (
        when(field == '""', "").otherwise(unquote(field))
        if is_string
        else unquote(field)
    )


def _parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    read_schema = StructType([*schema, StructField("corrupt_line", StringType())])
    record = from_json(
        "line", read_schema, {"columnNameOfCorruptRecord": "corrupt_line"}
    )
    parsed = with_column_once(lines, "record", record).withColumn(
        "enclosed", parse_wrapped_json("line", names=[])
    )
    is_valid = isnull("record.corrupt_line") & unwrap_object("enclosed").isNotNull()
    valid_record = when(is_valid, col("record").dropFields("corrupt_line"))
    return flatten_record(
        with_column_once(parsed, "record", valid_record).drop("enclosed")
    )
