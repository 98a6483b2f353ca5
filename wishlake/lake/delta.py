"""Delta Lake tables, for lakes whose other readers expect that format.

Requires the Delta jar, which is not bundled with PySpark. Without it, the tests cover the calls made to Spark.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from typing import Any, NoReturn

from pyspark.sql import Column, DataFrame, SparkSession

from wishlake.lake.files import Folder
from wishlake.lake.table import Check, Table
from wishlake.lake.versions import MissingVersionError, Version
from wishlake.operators.columns import quoted
from wishlake.scratch import Workspace

DELTA_LOG = "_delta_log"

# The two Spark session settings required by the Delta Lake documentation.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}

_METADATA_PREFIX = "wishlake "


class UnsupportedTableError(TypeError):
    """Raised when a job requires an operation that is not supported on Delta tables."""


class DeltaTable:
    """Delta-backed substitute for ``Table`` in SQL and in jobs that read, overwrite, update or restore a table.

    Features that depend on wishlake's file layout are rejected before anything is written: batches, stream consumers,
    compaction and vacuum. Delta has its own commands for the last two.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.absolute_uri()

    def __getattr__(self, name: str) -> NoReturn:
        if name in ("folder", "version_files") or (
            hasattr(Table, name) and not name.startswith("_")
        ):
            raise UnsupportedTableError(
                f"{self.path} is a Delta table; this job needs {name} of a Parquet table"
            )
        raise AttributeError(name)

    def exists(self) -> bool:
        return self.fingerprint() is not None

    def fingerprint(self) -> str | None:
        return self._folder.last_match(f"{DELTA_LOG}/[0-9]*.json")

    def versions(self) -> list[int]:
        stems = (name.removesuffix(".json") for name in self._folder.entries(DELTA_LOG))
        return [int(stem) for stem in stems if stem.isdigit()]

    def current(self) -> Version:
        return self._version(numbers[-1]) if (numbers := self.versions()) else Version()

    def history(self) -> list[Version]:
        return [self._version(number) for number in self.versions()]

    def read(self, version: int | None = None) -> DataFrame:
        options = {} if version is None else {"versionAsOf": version}
        return self.spark.read.load(self.path, format="delta", **options)

    def overwrite(
        self,
        rows: DataFrame,
        partition_by: str | Column | None = None,
        notes: Mapping[str, Any] | None = None,
        check: Check | None = None,
    ) -> Version:
        return self._write(
            rows,
            partition_by,
            notes,
            check,
            {"overwriteSchema": True},
            operation="overwrite",
        )

    def keep_rows(self, row_filter: Callable[[DataFrame], DataFrame]) -> Version:
        return self._write(
            row_filter(self.read()),
            self.current().partition_column,
            None,
            None,
            {},
            operation="rewrite",
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_by: str | Column,
        partitions: Iterable[Any],
        notes: Mapping[str, Any] | None = None,
        check: Check | None = None,
    ) -> Version:
        self._require_column(partition_by)
        values_sql = ", ".join(json.dumps(str(partition)) for partition in partitions)
        condition = (
            f"string({quoted(partition_by)}) IN ({values_sql})"
            if values_sql
            else "false"
        )
        options = {"replaceWhere": condition}
        return self._write(
            rows, partition_by, notes, check, options, operation="replace_partitions"
        )

    def restore(self, version: int) -> Version:
        if version not in self.versions():
            raise MissingVersionError(
                f"{self.path} has no version {version}; it has {self.versions()}"
            )
        target = self._version(version)
        version_fields = {"operation": "restore", "restored_from": version}
        options = {"overwriteSchema": True}
        return self._write(
            self.read(version),
            target.partition_column,
            target.notes,
            None,
            options,
            **version_fields,
        )

    def _write(
        self,
        rows: DataFrame,
        partition_by: str | Column | None,
        notes: Mapping[str, Any] | None,
        check: Check | None,
        options: dict[str, Any],
        **version_fields: Any,
    ) -> Version:
        """Write a new version. Delta commits on write, so with a ``check`` the rows are staged and validated first."""
        self._require_column(partition_by)
        metadata = {
            "notes": {**self.current().notes, **(notes or {})},
            "partition_column": partition_by,
            **version_fields,
        }
        options = options | {"userMetadata": _METADATA_PREFIX + json.dumps(metadata)}
        with Workspace(self.spark, "delta") as workspace:
            if check:
                rows = workspace.stash(rows, "checked")
                check(rows)
            rows.write.save(
                self.path,
                format="delta",
                mode="overwrite",
                partitionBy=partition_by,
                **options,
            )
        return self.current()

    def _version(self, number: int) -> Version:
        """Build a ``Version`` from a commit's wishlake metadata. Commits from other tools only have a number."""
        actions = map(
            json.loads,
            self._folder.read_bytes(f"{DELTA_LOG}/{number:020d}.json").splitlines(),
        )
        commit = next(
            (action["commitInfo"] for action in actions if "commitInfo" in action), {}
        )
        metadata = commit.get("userMetadata") or ""
        fields = (
            json.loads(metadata.removeprefix(_METADATA_PREFIX))
            if metadata.startswith(_METADATA_PREFIX)
            else {}
        )
        return Version(number, **fields)

    def _require_column(self, partition_by: str | Column | None) -> None:
        if isinstance(partition_by, Column):
            raise UnsupportedTableError(
                f"{self.path} is a Delta table, which only a column can partition"
            )
