"""Data lake storage: zones, versioned tables and atomic commits."""

from wishlake.lake.catalog import (
    BRONZE,
    CACHE,
    LOGS,
    QUARANTINE,
    REPORTS,
    SCRATCH,
    SILVER,
    STAGING,
    Lake,
)
from wishlake.lake.delta import UnsupportedTableError
from wishlake.lake.table import IncompleteStreamError, Table
from wishlake.lake.versions import ConcurrentWriteError, MissingVersionError
from wishlake.lake.views import ViewError

__all__ = [
    "BRONZE",
    "CACHE",
    "LOGS",
    "QUARANTINE",
    "REPORTS",
    "SCRATCH",
    "SILVER",
    "STAGING",
    "ConcurrentWriteError",
    "IncompleteStreamError",
    "Lake",
    "MissingVersionError",
    "Table",
    "UnsupportedTableError",
    "ViewError",
]
