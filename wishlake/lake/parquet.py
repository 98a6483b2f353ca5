"""Read, list and stream plain Parquet folders written by other tools."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wishlake.lake.files import Folder

# By default a file stream skips files over a week older than the newest one, which can drop late-arriving files.
_MAX_FILE_AGE = "36500d"
# Matches the URI scheme and the slashes after it, which Spark formats inconsistently.
_URI_SCHEME_PATTERN = "^[^/]*/+"
_FILE_ID_LENGTH = 16


def read_parquet_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` with schema merging. Columns missing from a file are read as null."""
    return spark.read.parquet(
        path,
        mergeSchema=True,
        recursiveFileLookup=_has_non_partition_subfolders(Folder(spark, path)),
    )


def read_parquet_files(
    spark: SparkSession, path: str, uris: Sequence[str]
) -> DataFrame:
    """Like ``read_parquet_folder``, but read only the given files under ``path``. No other file is opened."""
    folder = Folder(spark, path)
    options = (
        {}
        if folder.is_file() or _has_non_partition_subfolders(folder)
        else {"basePath": path}
    )
    return spark.read.options(**options).parquet(
        *map(_to_escaped_path, uris), mergeSchema=True
    )


def total_size(spark: SparkSession, uris: Sequence[str]) -> int:
    if not uris:
        return 0
    return (
        spark.read.load(list(map(_to_escaped_path, uris)), format="binaryFile")
        .agg(F.sum("length"))
        .first()[0]
        or 0
    )


def list_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the URIs of the files at or under ``path``, keyed by file id (a short, stable hash of the file path)."""
    if not Folder(spark, path).exists():
        return {}
    listing = spark.read.load(
        path, format="binaryFile", recursiveFileLookup=True
    )._jdf.inputFiles()
    # Fetch all URIs as one string; ``DataFrame.inputFiles`` would make one JVM call per file.
    uris = spark._jvm.scala.Predef.genericWrapArray(listing).mkString("\n").splitlines()
    return {
        hashlib.sha256(re.sub(_URI_SCHEME_PATTERN, "", uri).encode()).hexdigest()[
            :_FILE_ID_LENGTH
        ]: uri
        for uri in uris
    }


def exclude_files(df: DataFrame, file_ids: Collection[str]) -> DataFrame:
    """Exclude the given file ids from a file scan or stream. Spark prunes these files without opening them."""
    if not file_ids:
        return df
    id_expr = f"left(sha2(regexp_replace(_metadata.file_path, '{_URI_SCHEME_PATTERN}', ''), 256), {_FILE_ID_LENGTH})"
    return df.where(f"{id_expr} NOT IN ({', '.join(map(repr, file_ids))})")


def stream_parquet_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream all files at or under ``path``, reading ``column=value`` subfolders as partition columns."""
    folder = Folder(spark, path)
    if folder.is_file():
        parent, _, name = folder.absolute_uri().rpartition("/")
        return stream_parquet_glob(
            spark, f"{parent}/{{{name}}}", schema, max_files_per_batch
        )
    reader = _stream_reader(spark, schema, max_files_per_batch)
    return reader.parquet(
        path, recursiveFileLookup=_has_non_partition_subfolders(folder)
    )


def stream_parquet_glob(
    spark: SparkSession,
    pattern: str,
    schema: StructType | str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files at or under the paths matching a glob. The glob is allowed to match nothing."""
    return _stream_reader(spark, schema, max_files_per_batch).parquet(
        pattern, recursiveFileLookup=True
    )


def listing_digest(spark: SparkSession, path: str) -> int | None:
    """Return a hash that changes when a file under ``path`` is added, removed or rewritten. No file is opened."""
    if not Folder(spark, path).exists():
        return None
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def _to_escaped_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters so that Spark treats it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _stream_reader(
    spark: SparkSession, schema: StructType | str, max_files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )


def _has_non_partition_subfolders(folder: Folder) -> bool:
    """Check for subfolders other than ``column=value`` partitions; Spark skips those by default."""
    return any("=" not in name for name in folder.entries(folders_only=True))
