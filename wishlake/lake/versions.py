"""The commit protocol that makes writes atomic on any storage backend.

Each write goes to its own folder, ``_data/write=<random id>``, and becomes visible once a small version file,
``_versions/<number>.json``, references it. An interrupted write leaves an unreferenced folder, and a table's data
files are never moved or modified. The protocol assumes a single writer per table at a time.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, replace
from typing import Any

from wishlake.lake.files import Folder

DATA_DIR = "_data"
VERSIONS_DIR = "_versions"
# Exports are versioned like tables but in a separate folder, so an export inside a lake is not mistaken for a table.
EXPORT_VERSIONS_DIR = "_exports"
CONSUMERS_DIR = "_followers"
_RETIRED_DIR = "_retired"

# Operation name for a version that only drops old batch ids and has the same rows as the previous version.
VACUUM = "vacuum"


class MissingVersionError(LookupError):
    """Raised when a table or the requested version was never committed or has been removed."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed a version during this write."""


@dataclass(frozen=True)
class Version:
    """Metadata for one snapshot of a table. Version -1 is the state before the first write.

    Attributes:
        folders: the data folders, relative to the table root.
        schema: the Spark schema of the data folders, in JSON form.
        partition_column: the column encoded in the folder names, if any.
        external: a Parquet folder written by another tool, whose rows are also part of the table.
        absorbed: the folder containing the manifest of external files superseded by a rewrite.
        batches: batch ids in append order, each mapped to its data folder (None for an empty batch).
        released: the number of earlier batches that a vacuum has removed from ``batches``.
        released_ids: a Parquet folder with the ids of the released batches, so that appends stay idempotent.
        lineage: an id that changes when rows are overwritten, but not when they are appended, compacted or deleted.
        overwritten: whether any rows came from an overwrite rather than from ``external`` or a batch.
        notes: job metadata committed together with the data, such as a cursor.
        operation: the operation that created this version.
        restored_from: the number of the version that this one was restored from.
    """

    number: int = -1
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    partition_column: str | None = None
    external: str | None = None
    absorbed: str | None = None
    batches: dict[str, str | None] = field(default_factory=dict)
    released: int = 0
    released_ids: str | None = None
    lineage: str | None = None
    overwritten: bool = False
    notes: dict[str, Any] = field(default_factory=dict)
    operation: str | None = None
    restored_from: int | None = None

    @property
    def batch_count(self) -> int:
        return self.released + len(self.batches)

    def batch_folders(self, after: int = 0) -> list[str]:
        """Return the batch folders, excluding the first ``after`` batches and any that have been released."""
        return [
            folder
            for folder in list(self.batches.values())[max(0, after - self.released) :]
            if folder
        ]

    def own_folders(self) -> list[str]:
        """Return the folders required to read or append to this version."""
        return [
            folder
            for folder in (*self.folders, self.absorbed, self.released_ids)
            if folder
        ]


class VersionStore:
    """Reads and writes the numbered version files in a subfolder."""

    def __init__(self, folder: Folder, subfolder: str = VERSIONS_DIR):
        self._folder = folder
        self._subfolder = subfolder

    def numbers(self) -> list[int]:
        all_numbers = map(_parse_version_number, self._folder.entries(self._subfolder))
        oldest_number = self._oldest()
        return [number for number in all_numbers if number >= oldest_number]

    def retire_before(self, number: int) -> None:
        """Atomically expire all versions before ``number`` so that their files can be deleted."""
        if number > self._oldest():
            self._folder.create_json(
                f"{self._subfolder}/{_RETIRED_DIR}/{number:010d}.json", {}
            )

    def latest(self) -> Version | None:
        name = self._folder.last_match(f"{self._subfolder}/[0-9]*.json")
        return (
            Version(**self._folder.read_json(f"{self._subfolder}/{name}"))
            if name
            else None
        )

    def get(self, number: int) -> Version:
        if 0 <= number < self._oldest():
            raise MissingVersionError(
                f"A vacuum removed version {number} of {self._folder.uri}"
            )
        if not self._folder.exists(self._file_of(number)):
            raise MissingVersionError(
                f"{self._folder.uri} has no version {number}; it has {self.numbers()}"
            )
        return Version(**self._folder.read_json(self._file_of(number)))

    def publish(self, base: Version, **changes: Any) -> Version:
        """Apply ``changes`` to ``base`` and commit the result as the next version."""
        version = replace(
            base, **{"restored_from": None, **changes, "number": base.number + 1}
        )
        try:
            self._folder.create_json(self._file_of(version.number), asdict(version))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self._folder.uri} already has a version {version.number}"
            ) from error
        return version

    def _oldest(self) -> int:
        return _parse_version_number(
            self._folder.last_match(f"{self._subfolder}/{_RETIRED_DIR}/[0-9]*.json")
            or "0"
        )

    def _file_of(self, number: int) -> str:
        return f"{self._subfolder}/{number:010d}.json"


def new_data_folder(root: Folder) -> str:
    return root.new_subfolder(f"{DATA_DIR}/write=")


def _parse_version_number(name: str) -> int:
    return int(name.removesuffix(".json"))
