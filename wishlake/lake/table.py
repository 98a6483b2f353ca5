"""A versioned Parquet table with atomic overwrites, updates and appends, and time travel to earlier versions."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_name,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
)
from pyspark.sql.types import StructType

from wishlake.lake.files import Folder
from wishlake.lake.parquet import (
    list_files,
    listing_digest,
    read_parquet_files,
    read_parquet_folder,
    stream_parquet_folder,
    stream_parquet_glob,
    total_size,
    exclude_files,
)
from wishlake.lake.versions import (
    DATA_DIR,
    EXPORT_VERSIONS_DIR,
    CONSUMERS_DIR,
    VACUUM,
    MissingVersionError,
    Version,
    VersionStore,
    new_data_folder,
)
from wishlake.operators.columns import empty_frame, quoted, widen_schema

# Internal column that names the folders when partitioning by an expression. It is not part of the table schema.
_PARTITION_LABEL_COLUMN = "lake_partition"
# Partition label for unpartitioned rows that are rewritten together with partitioned rows.
_DEFAULT_PARTITION_LABEL = "unlabelled"
_ABSORBED_FILE = "files.json"

_log = logging.getLogger(__name__)

Check = Callable[[DataFrame], None]


class IncompleteStreamError(RuntimeError):
    """Raised when a stream would miss rows."""


@dataclass(frozen=True)
class FileSubset:
    """A subset of a version's files: data folders, and external file URIs keyed by file id."""

    version: Version
    folders: list[str]
    external_files: dict[str, str]

    def __bool__(self) -> bool:
        return bool(self.folders or self.external_files)


class Table:
    """A versioned table at a path. A plain Parquet folder can also be opened as a table and appended to.

    ``partition_by`` is either a column name, which enables partition pruning on that column, or an expression,
    which groups the files without adding a column. A partition is identified by its value as a string.
    A ``check`` callback validates the written rows and can raise to abort the commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.version_files = VersionStore(self.folder)
        self.path = self.folder.uri

    def __repr__(self) -> str:
        return f"Table({self.path!r})"

    def current(self) -> Version:
        if latest := self.version_files.latest():
            return latest
        is_plain_folder = self.folder.entries() and not self.folder.exists(
            EXPORT_VERSIONS_DIR
        )
        return (
            Version(external=self.folder.absolute_uri())
            if is_plain_folder
            else Version()
        )

    def exists(self) -> bool:
        return self.current() != Version()

    def versions(self) -> list[int]:
        """Return the numbers of all readable versions."""
        return self.version_files.numbers()

    def history(self) -> list[Version]:
        return [self.version_files.get(number) for number in self.versions()]

    def partitions(self) -> list[str]:
        return sorted(
            {_parse_partition_value(folder) for folder in self.current().folders}
            - {None}
        )

    def data_paths(self) -> list[str]:
        """Return the current version's data paths, for tools that read Parquet directly."""
        version = self.current()
        external_paths = (
            map(unquote, self._fresh_files(version).values())
            if version.absorbed
            else [version.external]
        )
        return [*filter(None, external_paths), *self._absolute(version.folders)]

    def size(self, subset: FileSubset | None = None) -> int:
        """Return the size in bytes of the current version, or of the given file subset."""
        subset = self.part() if subset is None else subset
        return total_size(self.spark, list(subset.external_files.values())) + sum(
            map(self.folder.size, subset.folders)
        )

    def fingerprint(self) -> str:
        """Return a string that changes whenever the table's data may have changed. No rows are read."""
        version = self.current()
        external_digest = (
            listing_digest(self.spark, version.external) if version.external else None
        )
        return f"{version.number} {version.folders[-1:]} {external_digest}"

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current or an earlier version. Later writes do not affect the returned DataFrame."""
        snapshot = (
            self.current() if version is None else self.version_files.get(version)
        )
        if snapshot.external and not snapshot.absorbed:
            return self._beside(
                read_parquet_folder(self.spark, snapshot.external),
                snapshot,
                snapshot.folders,
            )
        return self.read_part(
            FileSubset(snapshot, snapshot.folders, self._fresh_files(snapshot))
        )

    def read_partitions(self, partitions: Iterable[Any]) -> DataFrame:
        version = self.current()
        return self._scan(version, self._folders_of(version, partitions))

    def read_batch(self, batch: int | str) -> DataFrame:
        """Read a batch as it was originally appended."""
        version = self.current()
        if str(batch) not in version.batches:
            raise MissingVersionError(
                f"{self.path} does not hold batch {batch} apart from its other rows"
            )
        folder = version.batches[str(batch)]
        return self._scan(version, [folder] if folder else [])

    def part(
        self, partition_filter: Callable[[str | None], bool] = lambda partition: True
    ) -> FileSubset:
        """Select the current version's files by partition value. External files have the value None."""
        version = self.current()
        folders = [
            folder
            for folder in version.folders
            if partition_filter(_parse_partition_value(folder))
        ]
        return FileSubset(
            version,
            folders,
            self._fresh_files(version) if partition_filter(None) else {},
        )

    def read_part(self, subset: FileSubset) -> DataFrame:
        if subset.external_files:
            external_df = read_parquet_files(
                self.spark,
                subset.version.external,
                list(subset.external_files.values()),
            )
            return self._beside(external_df, subset.version, subset.folders)
        if subset.version.external and subset.version.schema is None:
            return read_parquet_folder(self.spark, subset.version.external).limit(0)
        return self._scan(subset.version, subset.folders)

    def absorbed_files(self, version: Version) -> set[str]:
        """Return the ids of the external files that a version skips because a rewrite has superseded them."""
        return (
            set(self.folder.read_json(f"{version.absorbed}/{_ABSORBED_FILE}"))
            if version.absorbed
            else set()
        )

    def stream(
        self, schema: StructType | str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Return a file stream of all data ever ingested: the external folder and the committed batches.

        Rewrites, such as compaction or deletion, do not affect the stream. Raises if the table has been overwritten
        or a vacuum has released batches; use ``following`` in those cases.
        """
        version = self.current()
        if version.overwritten or version.released:
            raise IncompleteStreamError(
                f"{self.path} no longer has all its rows in the files that they arrived in"
            )
        return self.stream_files(
            version, version.batch_folders(), set(), schema, max_files_per_batch
        )

    def stream_files(
        self,
        version: Version,
        folders: list[str],
        excluded_ids: set[str],
        schema: StructType | str,
        max_files: int | None,
    ) -> DataFrame:
        """Stream the given data folders and the version's external files, except those in ``excluded_ids``."""
        # A stream's sources must not change across restarts, so include both even when one has no files.
        external_df = stream_parquet_folder(
            self.spark, version.external or self.path, schema, max_files
        )
        managed_df = stream_parquet_glob(
            self.spark,
            f"{self.path}/{{{','.join(folders) or 'none'}}}",
            schema,
            max_files,
        )
        return exclude_files(external_df, excluded_ids).unionByName(
            managed_df, allowMissingColumns=True
        )

    def register(self, path: str) -> Version:
        """Register an existing Parquet file or folder as this table, without copying it."""
        source = Folder(self.spark, path)
        if not source.exists():
            raise FileNotFoundError(path)
        new_version = Version(
            external=source.absolute_uri(),
            lineage=uuid.uuid4().hex,
            operation="register",
        )
        return self.version_files.publish(self.current(), **asdict(new_version))

    def restore(self, version: int) -> Version:
        """Restore an earlier version as a new commit, without copying data. The history records the source version."""
        version_fields = {
            "lineage": uuid.uuid4().hex,
            "operation": "restore",
            "restored_from": version,
        }
        base = self.current()
        target = self.version_files.get(version)
        # Batches released since that version may have had their original files deleted.
        version_fields["overwritten"] = target.overwritten or not all(
            map(self.folder.exists, target.batch_folders())
        )
        return self.version_files.publish(base, **asdict(target) | version_fields)

    def overwrite(
        self,
        rows: DataFrame,
        partition_by: str | Column | None = None,
        notes: Mapping[str, Any] | None = None,
        check: Check | None = None,
    ) -> Version:
        """Overwrite the table's data and schema atomically. ``rows`` may be derived from this table.

        Any external folder is detached: files added to it later are no longer part of the table.
        """
        base = self.current()
        staged = self._write(rows, partition_by, check)
        if base.external and not Folder(self.spark, base.external).is_file():
            _log.warning(
                "%s is being replaced, and will no longer see files added to %s",
                self.path,
                base.external,
            )
        return self._publish(
            base,
            staged,
            [],
            notes,
            **_overwrite_metadata("overwrite"),
            external=None,
            absorbed=None,
        )

    def rewrite(
        self,
        subset: FileSubset,
        rows: DataFrame,
        partition_by: str | Column | None = None,
        notes: Mapping[str, Any] | None = None,
        check: Check | None = None,
    ) -> Version:
        """Replace the files in ``subset`` with new files holding some or all of their rows. Other files are unchanged.

        The external folder stays attached: the rewritten files are skipped from now on, but new files are still read.
        """
        base = subset.version
        replaced_folders = set(subset.folders)
        retained_folders = [
            folder for folder in base.folders if folder not in replaced_folders
        ]
        if retained_folders and base.partition_column != _get_partition_column(
            partition_by
        ):
            raise ValueError(
                f"{self.path} has partition column {base.partition_column}; rewrite all to change that"
            )
        staged = self._write(rows, partition_by, check)
        manifest_folder = base.absorbed
        if subset.external_files:
            manifest_folder = new_data_folder(self.folder)
            file_ids = sorted(self.absorbed_files(base) | subset.external_files.keys())
            self.folder.create_json(f"{manifest_folder}/{_ABSORBED_FILE}", file_ids)
        return self._publish(
            base,
            staged,
            retained_folders,
            notes,
            operation="rewrite",
            absorbed=manifest_folder,
        )

    def keep_rows(self, row_filter: Callable[[DataFrame], DataFrame]) -> Version:
        """Keep only the rows returned by ``row_filter``, which must evaluate each row independently.

        Only partitions with deleted rows are rewritten, and the remaining rows stay in their original partitions.
        """
        labelled_df = self._labelled(self.part())
        counts_before, counts_after = (
            df.groupBy(_PARTITION_LABEL_COLUMN).count()
            for df in (labelled_df, row_filter(labelled_df))
        )
        # Collects at most one row per partition.
        affected_partitions = {
            row[_PARTITION_LABEL_COLUMN]
            for row in counts_before.subtract(counts_after).collect()
        }
        subset = self.part(
            lambda partition: (partition or _DEFAULT_PARTITION_LABEL)
            in affected_partitions
        )
        if not subset:
            return self.version_files.publish(subset.version, operation="rewrite")
        if subset.version.partition_column or affected_partitions == {
            _DEFAULT_PARTITION_LABEL
        }:
            return self.rewrite(
                subset,
                row_filter(self.read_part(subset)),
                subset.version.partition_column,
            )
        return self.rewrite(
            subset, row_filter(self._labelled(subset)), col(_PARTITION_LABEL_COLUMN)
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_by: str | Column,
        partitions: Iterable[Any],
        notes: Mapping[str, Any] | None = None,
        check: Check | None = None,
    ) -> Version:
        """Overwrite the given partitions with ``rows``, leaving the files of all other partitions unchanged."""
        base = self.current()
        partitions = {str(partition) for partition in partitions}
        replaced_folders = set(self._folders_of(base, partitions))
        schema = self._schema_with(base, rows, partition_by)
        staged = self._write(rows, partition_by, check)
        unexpected_partitions = {
            _parse_partition_value(folder) for folder in staged.folders
        } - partitions
        if unexpected_partitions:
            raise ValueError(
                f"Rows fall outside the partitions to replace: {sorted(unexpected_partitions)}"
            )
        retained_folders = [
            folder for folder in base.folders if folder not in replaced_folders
        ]
        return self._publish(
            base,
            staged,
            retained_folders,
            notes,
            **_overwrite_metadata("replace_partitions"),
            schema=schema,
        )

    def append(
        self,
        rows: DataFrame,
        batch: int | str | Column | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> list[str]:
        """Append the batches that are not already in the table and return their ids. Batches may add columns.

        ``batch`` is either a single id for all rows, or an integer id column to append many batches in one pass.
        If it is omitted, the rows are always appended.
        """
        base = self.current()
        new_batches: dict[str, str | None] = {}
        if isinstance(batch, Column):
            label = coalesce(batch.cast("string"), raise_error("A batch id is null"))
            rows = self.not_landed(rows, batch, base)
        elif batch is None:
            label = lit(f"append-{base.number + 1}")
        elif self.has_batch(batch, base):
            return []
        else:
            label = lit(str(batch))
            new_batches = {str(batch): None}
        schema = self._schema_with(base, rows, label)
        staged = self._write(rows, label)
        new_batches |= {
            _parse_partition_value(folder): folder for folder in staged.folders
        }
        if new_batches or base == Version():
            batches = base.batches | new_batches
            self._publish(
                base,
                staged,
                base.folders,
                notes,
                operation="append",
                schema=schema,
                batches=batches,
            )
        return list(new_batches)

    def has_batch(self, batch: int | str, version: Version | None = None) -> bool:
        """Return whether a batch with this id has ever been appended."""
        version = version or self.current()
        if str(batch) in version.batches or not version.released_ids:
            return str(batch) in version.batches
        return (
            not self.released_batches(version)
            .where(col("released_id") == str(batch))
            .isEmpty()
        )

    def not_landed(
        self, rows: DataFrame, batch: Column, version: Version | None = None
    ) -> DataFrame:
        """Return the rows whose integer ``batch`` id has never been appended."""
        version = version or self.current()
        if committed_ids := [
            int(batch_id)
            for batch_id in version.batches
            if batch_id.removeprefix("-").isdecimal()
        ]:
            rows = rows.where(batch.isNull() | ~batch.isin(committed_ids))
        if version.released_ids:
            released_df = self.released_batches(version)
            rows = rows.join(
                released_df,
                batch.cast("string") == released_df["released_id"],
                "left_anti",
            )
        return rows

    def released_batches(self, version: Version) -> DataFrame:
        """Return the ``released_id`` of each batch that a vacuum has removed from the version files."""
        if not version.released_ids:
            return empty_frame(self.spark, "released_id string")
        return self.spark.read.schema("released_id string").parquet(
            f"{self.path}/{version.released_ids}"
        )

    def newest_versions(self, count: int) -> list[Version]:
        """Return the latest ``count`` versions, oldest first. Vacuum commits are included but not counted."""
        if count < 1:
            raise ValueError("The current version must be kept")
        latest_versions: list[Version] = []
        for number in reversed(self.versions()):
            latest_versions.insert(0, self.version_files.get(number))
            if sum(version.operation != VACUUM for version in latest_versions) == count:
                break
        return latest_versions

    def bookmarks(self) -> list[Version]:
        """Return the latest bookmark of each consumer that can still resume; see ``wishlake.lake.followers``."""
        lineage = self.current().lineage
        consumer_dirs = self.folder.entries(CONSUMERS_DIR)
        latest_bookmarks = (
            VersionStore(self.folder, f"{CONSUMERS_DIR}/{name}").latest()
            for name in consumer_dirs
        )
        return [
            bookmark
            for bookmark in latest_bookmarks
            if bookmark and bookmark.lineage == lineage
        ]

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """Return the data folders that no retained version or stream needs: superseded data and aborted writes."""
        retained_versions = self.newest_versions(keep_versions)
        used = {
            folder
            for version in (*retained_versions, *self.bookmarks())
            for folder in version.own_folders()
        }
        used.update(retained_versions[-1].batch_folders() if retained_versions else [])
        partly_used = {folder.rpartition("/")[0] for folder in used}
        unused = []
        for write_dir in (
            f"{DATA_DIR}/{name}" for name in self.folder.entries(DATA_DIR)
        ):
            names = (
                self.folder.entries(write_dir, folders_only=True)
                if write_dir in partly_used
                else []
            )
            unused += [
                folder
                for folder in [f"{write_dir}/{name}" for name in names] or [write_dir]
                if folder not in used
            ]
        return self._absolute(unused)

    def _fresh_files(self, version: Version) -> dict[str, str]:
        absorbed_ids = self.absorbed_files(version)
        external_files = (
            list_files(self.spark, version.external) if version.external else {}
        )
        return {
            file_id: uri
            for file_id, uri in external_files.items()
            if file_id not in absorbed_ids
        }

    def _beside(
        self, external_df: DataFrame, version: Version, folders: list[str]
    ) -> DataFrame:
        """Union the external rows with the given data folders, keeping the table's original columns first."""
        if version.schema is None:
            return external_df
        managed_df = self._scan(version, folders)
        left_df, right_df = (
            (managed_df, external_df) if version.absorbed else (external_df, managed_df)
        )
        return left_df.unionByName(right_df, allowMissingColumns=True)

    def _labelled(self, subset: FileSubset) -> DataFrame:
        """Read ``subset`` with a partition label column. Labels are escaped in the folder name and again in the URI."""
        escaped = regexp_extract(
            input_file_name(), f"/{DATA_DIR}/write=[^/]+/[^/=]+=([^/]+)/[^/]+$", 1
        )
        label = url_decode(url_decode(replace(escaped, lit("+"), lit("%252B"))))
        return self.read_part(subset).withColumn(
            _PARTITION_LABEL_COLUMN,
            regexp_replace(label, r"^\z", _DEFAULT_PARTITION_LABEL),
        )

    def _write(
        self,
        rows: DataFrame,
        partition_by: str | Column | None,
        check: Check | None = None,
    ) -> Version:
        """Stage rows in a new folder that is not yet visible to readers."""
        folder = new_data_folder(self.folder)
        schema = rows.drop(_PARTITION_LABEL_COLUMN).schema
        column = _get_partition_column(partition_by)
        if partition_by is None:
            rows.write.parquet(f"{self.path}/{folder}")
            folders = [folder]
        else:
            labelled_df = (
                rows
                if column
                else rows.withColumn(_PARTITION_LABEL_COLUMN, partition_by)
            )
            labelled_df.write.parquet(
                f"{self.path}/{folder}", partitionBy=column or _PARTITION_LABEL_COLUMN
            )
            folders = [
                f"{folder}/{name}"
                for name in self.folder.entries(folder, folders_only=True)
            ]
        staged = Version(
            folders=folders, schema=schema.jsonValue(), partition_column=column
        )
        if check:
            check(self._scan(staged, folders))
        return staged

    def _publish(
        self,
        base: Version,
        staged: Version,
        kept: list[str],
        notes: Mapping[str, Any] | None,
        **changes: Any,
    ) -> Version:
        layout = {"schema": staged.schema, "partition_column": staged.partition_column}
        notes = {**base.notes, **(notes or {})}
        return self.version_files.publish(
            base, folders=kept + staged.folders, notes=notes, **layout | changes
        )

    def _scan(self, version: Version, folders: list[str]) -> DataFrame:
        if version.schema is None:
            raise MissingVersionError(f"{self.path} has no finished version")
        schema = StructType.fromJson(version.schema)
        if not folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if not version.partition_column:
            return reader.parquet(*self._absolute(folders))
        df = reader.option("basePath", f"{self.path}/{DATA_DIR}").parquet(
            *self._absolute(folders)
        )
        return df.select(*map(quoted, schema.names))

    def _schema_with(
        self, base: Version, rows: DataFrame, partition_by: str | Column
    ) -> dict:
        """Merge the table schema with that of ``rows``. Raises if the schemas or partitioning are incompatible."""
        if base.folders and base.partition_column != _get_partition_column(
            partition_by
        ):
            raise ValueError(
                f"{self.path} has partition column {base.partition_column}; overwrite it to change that"
            )
        schema = (
            widen_schema(StructType.fromJson(base.schema), rows.schema)
            if base.schema
            else rows.schema
        )
        if base.external and not base.absorbed and schema.jsonValue() != base.schema:
            widen_schema(read_parquet_folder(self.spark, base.external).schema, schema)
        return schema.jsonValue()

    def _folders_of(self, version: Version, partitions: Iterable[Any]) -> list[str]:
        if None in map(_parse_partition_value, version.folders) or self._fresh_files(
            version
        ):
            raise ValueError(f"{self.path} is not stored by partition")
        partition_values = {str(partition) for partition in partitions}
        return [
            folder
            for folder in version.folders
            if _parse_partition_value(folder) in partition_values
        ]

    def _absolute(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.path}/{folder}" for folder in folders]


def _overwrite_metadata(operation: str) -> dict[str, Any]:
    return {"operation": operation, "lineage": uuid.uuid4().hex, "overwritten": True}


def _get_partition_column(partition_by: str | Column | None) -> str | None:
    return partition_by if isinstance(partition_by, str) else None


def _parse_partition_value(folder: str) -> str | None:
    """Return the partition value from ``_data/write=<id>/<name>=<value>``, or None for an unpartitioned write."""
    segments = folder.split("/")
    return unquote(segments[2].partition("=")[2]) if len(segments) > 2 else None
