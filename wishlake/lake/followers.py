"""Stream consumers that keep reading a table across compactions and vacuums.

A consumer reads a snapshot of the table on its first run, then each new batch or external file once. The table stores
its progress as a ``Version`` bookmark: ``folders`` lists the initial snapshot's folders until that run completes,
``released`` counts the consumed batches, and ``notes`` holds the ids of the consumed external files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, replace
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wishlake.lake.parquet import list_files
from wishlake.lake.table import IncompleteStreamError, Table
from wishlake.lake.versions import CONSUMERS_DIR, Version, VersionStore

_FINISHED = "finished"


@contextmanager
def following(
    source: Table, name: str, schema: StructType | str, is_new: bool
) -> Iterator[DataFrame]:
    """Yield a stream of the files that consumer ``name`` has not processed, and commit its bookmark on a clean exit.

    ``is_new`` means the stream has no checkpoint yet. Raises ``IncompleteStreamError`` if rows that the consumer
    needs are no longer available, or if the table has been overwritten since the consumer started.
    """
    version = source.current()
    if version.partition_column:
        raise IncompleteStreamError(
            f"The files of {source.path} lack its column {version.partition_column}"
        )
    store = _get_bookmark_store(source, name)
    absorbed_ids = source.absorbed_files(version)
    bookmark = store.latest()
    if is_new:
        bookmark = store.publish(
            bookmark or Version(),
            **asdict(_make_bookmark(version, version.folders, absorbed_ids)),
        )
    elif bookmark is None:
        # The checkpoint was created with ``Table.stream``, which starts from the earliest ingested data.
        bookmark = Version(
            lineage=None if version.overwritten else version.lineage,
            notes={"files": []},
        )

    seen_ids = set(bookmark.notes["files"])
    existing_ids = (
        list_files(source.spark, version.external).keys() if version.external else set()
    )
    if (
        bookmark.lineage != version.lineage
        or bookmark.released < version.released
        or absorbed_ids - seen_ids - existing_ids
    ):
        raise IncompleteStreamError(
            f"{source.path} has been replaced, or has lost files, since {name} last read it"
        )
    folders = bookmark.folders + version.batch_folders(after=bookmark.released)
    # After the first run, the stream's checkpoint already tracks the skipped files.
    yield source.stream_files(
        version,
        folders,
        set() if bookmark.operation == _FINISHED else seen_ids,
        schema,
        None,
    )

    new_bookmark = replace(
        _make_bookmark(version, [], seen_ids | existing_ids),
        number=bookmark.number,
        operation=_FINISHED,
    )
    if new_bookmark != bookmark:
        store.publish(bookmark, **asdict(new_bookmark))


def unregister_consumer(source: Table, name: str) -> None:
    """Stop retaining files for a consumer. Resuming it from its checkpoint then raises an error."""
    store = _get_bookmark_store(source, name)
    store.publish(
        store.latest() or Version(),
        folders=[],
        lineage="forgotten",
        notes={"files": []},
    )


def _make_bookmark(version: Version, folders: list[str], file_ids: set[str]) -> Version:
    notes = {"files": sorted(file_ids)}
    return Version(
        folders=folders,
        released=version.batch_count,
        lineage=version.lineage,
        notes=notes,
    )


def _get_bookmark_store(source: Table, name: str) -> VersionStore:
    return VersionStore(source.folder, f"{CONSUMERS_DIR}/name={quote(name, safe='')}")
