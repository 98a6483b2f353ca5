"""Export query results as CSV or JSON files that round-trip losslessly."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    substr,
    to_csv,
    when,
)
from pyspark.sql.types import StructType

from wishlake.datasets import create_lake_from_folder
from wishlake.lake.files import Folder
from wishlake.lake.versions import (
    EXPORT_VERSIONS_DIR,
    MissingVersionError,
    Version,
    VersionStore,
    new_data_folder,
)
from wishlake.scratch import new_scratch_path

# Spark's default formats would truncate timestamps to milliseconds.
_TEXT_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# CSV quotes are escaped by doubling (RFC 4180). Null is written as an empty field and an empty string as "".
_FORMAT_OPTIONS = {
    "csv": {
        **_TEXT_OPTIONS,
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {**_TEXT_OPTIONS, "ignoreNullFields": False},
}
EXPORT_FORMATS = tuple(_FORMAT_OPTIONS)

LISTING_EXPORT = """
    SELECT _id, _airbyte_emitted_at AS loaded_at, product_id, title, price, added_date, availability
    FROM bronze_listings
"""


def export(df: DataFrame, path: str, file_format: str) -> str:
    """Write ``df`` in parallel to files directly under ``path``, readable by any tool, and return the directory URI.

    Files are written to a hidden staging directory and replace the previous export only once complete. The previous
    files move back to their own staging directory, which is deleted if this process created it. Each CSV file has a
    header; in a single-column file, a null is written as an empty line.
    """
    if file_format not in EXPORT_FORMATS:
        raise ValueError(
            f"Unknown export format {file_format!r}; choose from {', '.join(EXPORT_FORMATS)}"
        )
    target = Folder(df.sparkSession, path)
    versions = VersionStore(target, EXPORT_VERSIONS_DIR)
    base_version = versions.latest() or Version()
    staging_dir = new_data_folder(target)
    _publish_latest_export(target, versions)
    if file_format == "csv":
        blank_lines = _write_csv(df, f"{target.uri}/{staging_dir}")
    else:
        blank_lines = 0
        df.write.save(
            f"{target.uri}/{staging_dir}",
            format=file_format,
            **_FORMAT_OPTIONS[file_format],
        )
    # Spark writes an empty file if the first partition has no rows. Skip it, as CSV readers would find no header.
    staged = [
        name
        for name in target.entries(staging_dir)
        if file_format != "csv" or target.size(f"{staging_dir}/{name}")
    ]
    files = {name: f"{name.partition('.')[0]}.{file_format}" for name in staged}
    metadata = {"format": file_format, "files": files, "blank_lines": blank_lines}
    versions.publish(
        base_version,
        folders=[staging_dir],
        schema=df.schema.jsonValue(),
        notes=metadata,
    )
    _publish_latest_export(target, versions)
    return target.uri


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export at ``path`` with its original schema."""
    source = Folder(spark, path)
    version = VersionStore(source, EXPORT_VERSIONS_DIR).latest()
    if version is None:
        raise MissingVersionError(f"{path} has no finished export")
    schema, file_format, (staging_dir,) = (
        StructType.fromJson(version.schema),
        version.notes["format"],
        version.folders,
    )
    published = set(source.entries()) & set(_map_export_file_names(version).values())
    files = [
        f"{source.uri}/{name}"
        for name in (
            *published,
            *(f"{staging_dir}/{staged}" for staged in source.entries(staging_dir)),
        )
    ]
    # The CSV reader only distinguishes empty strings from nulls if nullValue is a sentinel absent from the data.
    reader = spark.read.options(
        **_FORMAT_OPTIONS[file_format], mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    # It also skips empty lines regardless of options, so add them back as null rows.
    nulls = (lit(None).cast(column.dataType) for column in schema)
    null_rows = spark.range(version.notes.get("blank_lines", 0)).select(*nulls)
    return reader.load(files, file_format, schema).union(null_rows)


def _write_csv(df: DataFrame, path: str) -> int:
    """Write CSV as text, since Spark's CSV writer drops rows whose only field is null. Return the count of those."""
    options = {name: str(value) for name, value in _FORMAT_OPTIONS["csv"].items()}
    header = to_csv(struct(*map(lit, df.columns)), options)
    # ``to_csv`` also fails on such rows, so prepend a dummy field and strip it from the output.
    lines = df.select(
        substr(to_csv(struct(lit(0), "*"), options), lit(3)).alias("line")
    )
    metrics = Observation()
    observed = lines.observe(
        metrics, count("*").alias("lines"), count_if(col("line") == "").alias("blank")
    )
    # Each task writes one file, and the lower 33 bits of this id are the row number within the partition.
    is_first_row = monotonically_increasing_id() % 2**33 == 0
    with_header = observed.select(concat_ws("\n", when(is_first_row, header), "line"))
    with_header.write.option("maxRecordsPerFile", 0).text(path)
    if not metrics.get.get("lines"):
        df.sparkSession.range(1, numPartitions=1).select(header).write.mode(
            "append"
        ).text(path)
    return metrics.get.get("blank") or 0


def _publish_latest_export(target: Folder, versions: VersionStore) -> None:
    """Replace the previous export's published files with the latest export's. Also completes an interrupted swap."""
    exports = [versions.get(number) for number in versions.numbers()[-2:]]
    published = set(target.entries())
    for previous in exports[:-1]:
        for staged_name, published_name in _map_export_file_names(previous).items():
            if published_name in published:
                target.move(published_name, f"{previous.folders[0]}/{staged_name}")
        target.discard(previous.folders[0])
    for latest in exports[-1:]:
        for staged_name in _map_export_file_names(latest).keys() & target.entries(
            latest.folders[0]
        ):
            target.move(
                f"{latest.folders[0]}/{staged_name}",
                _map_export_file_names(latest)[staged_name],
            )


def _map_export_file_names(version: Version) -> dict[str, str]:
    """Map an export's staged file names to their published names."""
    return version.notes.get("files", {})


def export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw listings as CSV and as JSON Lines, and return the rows read back from both."""
    listings = create_lake_from_folder(spark, data_dir, "bronze_listings").sql(
        LISTING_EXPORT
    )
    export_dir = new_scratch_path(spark, "downloads")
    round_trip_dfs = []
    for file_format in EXPORT_FORMATS:
        path = f"{export_dir}/{file_format}"
        export(listings, path, file_format)
        round_trip_dfs.append(
            read_export(spark, path).select(lit(file_format).alias("file_format"), "*")
        )
    return reduce(DataFrame.unionByName, round_trip_dfs)


EXPORT_RESULTS_SQL = """
    SELECT unnest(['csv', 'json']) AS file_format, _id, _airbyte_emitted_at AS loaded_at, product_id, title, price,
           added_date, availability
    FROM bronze_listings
"""
