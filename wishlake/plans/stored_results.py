"""Materialize query results in the lake as standalone tables or as caches with staleness detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from wishlake.lake import CACHE, SCRATCH, Lake, Table


@dataclass(frozen=True)
class MaterializedResult:
    rows: DataFrame
    recomputed: bool


def store_result(
    lake: Lake,
    name: str,
    sql: str,
    args: Mapping[str, Any] | None = None,
    datasets: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Write the full result of ``sql`` to a table registered as ``scratch_<name>`` and return the stored rows."""
    table = lake.table(SCRATCH, name)
    table.overwrite(lake.sql(sql, args, datasets))
    lake.expose((SCRATCH, name))
    return table.read()


def materialize(
    lake: Lake,
    name: str,
    sql: str,
    args: Mapping[str, Any] | None = None,
    inputs: Sequence[Table] | None = None,
) -> MaterializedResult:
    """Return the result of ``sql`` from the ``cache_<name>`` table, recomputing it only if missing or stale.

    The cache metadata records the SQL text, arguments, upstream table versions and saved view definitions. If the query
    reads any other relation, such as a temporary view, ``inputs`` must list its underlying tables; otherwise the result
    is recomputed on every call. Versions are captured before the data is read, so a concurrent write causes at most
    one redundant recomputation.
    """
    relations = lake.relations_behind(sql)
    tables = lake.tables_named_in(" ".join(relations))
    views = {
        view: definition
        for view, definition in lake.views().items()
        if view in relations
    }
    cache_metadata = {
        "sql": sql,
        "args": {key: repr(value) for key, value in (args or {}).items()},
        "inputs": {
            table.path: table.fingerprint()
            for table in (*tables.values(), *(inputs or ()))
        },
        "views": views,
    }
    has_unknown_inputs = inputs is None and bool(
        relations - tables.keys() - views.keys()
    )
    cache_table = lake.table(CACHE, name)
    is_stale = (
        has_unknown_inputs
        or cache_table.current().notes.get("recipe") != cache_metadata
    )
    if is_stale:
        cache_table.overwrite(lake.sql(sql, args), notes={"recipe": cache_metadata})
    lake.expose((CACHE, name))
    return MaterializedResult(cache_table.read(), is_stale)
