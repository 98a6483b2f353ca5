"""Catalog of tables and saved views. Tables are stored at ``<root>/<zone>/<name>`` and queried as ``<zone>_<name>``."""

from __future__ import annotations

import logging
import re
import threading
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wishlake.lake.delta import DELTA_LOG, DeltaTable
from wishlake.lake.files import Folder
from wishlake.lake.table import Table
from wishlake.lake.views import ViewError, ViewStore, find_referenced_relations

STAGING = "00_staging"
BRONZE = "01_bronze"
SILVER = "02_silver"
REPORTS = "03_reports"
QUARANTINE = "quarantine"
LOGS = "logs"
SCRATCH = "scratch"
CACHE = "cache"

_NAME = re.compile(r"\w[\w.+-]*")

_log = logging.getLogger(__name__)

# Temporary views are scoped to the session, which multiple lakes and threads may share.
_view_lock = threading.RLock()
_registered_views: set[str] = set()


def to_view_name(zone: str, name: str) -> str:
    """Return a table's SQL view name, e.g. ``silver_listings`` for ``listings`` in ``02_silver``."""
    zone_name = re.sub(r"^\d+_", "", zone)
    return re.sub(r"\W", "_", f"{zone_name}_{name}", flags=re.ASCII).lower()


class Lake:
    """Catalog of the tables under one root. Tables are discovered from storage, so there is no metastore to sync."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self._views = ViewStore(self._folder)
        self.root = self._folder.absolute_uri().rstrip("/")

    def __repr__(self) -> str:
        return f"Lake({self.root!r})"

    def path(self, *names: str) -> str:
        """Build a path under the lake root, validating each segment to prevent path traversal."""
        for name in names:
            if not _NAME.fullmatch(name):
                raise ValueError(f"{name!r} is not usable as a name in the lake")
        return "/".join([self.root, *names])

    def table(self, zone: str, name: str, delta: bool = False) -> Table | DeltaTable:
        """Return a handle to a table that may not exist yet. Uses Delta if requested or if a Delta log is present."""
        path = self.path(zone, name)
        is_delta = delta or self._folder.exists(f"{zone}/{name}/{DELTA_LOG}")
        return DeltaTable(self.spark, path) if is_delta else Table(self.spark, path)

    def tables(self) -> dict[tuple[str, str], Table | DeltaTable]:
        """Return all readable tables keyed by zone and name, excluding those whose first write never completed."""
        return self._discover(lambda view: True)

    def tables_named_in(self, sql: str) -> dict[str, Table | DeltaTable]:
        """Return the tables whose SQL name appears as a token in ``sql``."""
        tables = self._discover(_extract_sql_tokens(sql).__contains__)
        return {to_view_name(*table_id): table for table_id, table in tables.items()}

    def expose(self, *table_ids: tuple[str, str]) -> dict[tuple[str, str], str]:
        """Register the given tables' current versions as temporary views for ``spark.sql`` and return the view names.

        With no arguments, register all tables and saved views.
        """
        tables = {
            table_id: self.table(*table_id) for table_id in table_ids
        } or self.tables()
        _register_temp_views(
            {
                to_view_name(*table_id): table.read()
                for table_id, table in tables.items()
            }
        )
        for name in () if table_ids else self.views():
            try:
                _register_temp_views({name: self.sql(f"TABLE `{name}`")})
            except AnalysisException as error:
                self.spark.catalog.dropTempView(name)
                _log.warning(
                    "View %s no longer fits its tables, and is left out: %s",
                    name,
                    error,
                )
        return {table_id: to_view_name(*table_id) for table_id in tables}

    def sql(
        self,
        query: str,
        args: Mapping[str, Any] | None = None,
        datasets: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Run a SQL query against the current table versions and view definitions.

        ``args`` binds values to ``:name`` parameters. ``datasets`` supplies extra named DataFrames the query may use.
        """
        return self._answer(
            query, args or {}, dict(datasets or {}), self.views(), within=()
        )

    def views(self) -> dict[str, str]:
        """Return the SQL definition of each saved view, keyed by name."""
        return self._views.definitions()

    def save_view(self, name: str, sql: str, replace: bool = False) -> None:
        """Save a query as a named view that other queries and views can reference. No data is materialised.

        Raises ``ViewError`` and leaves existing definitions unchanged if the query is invalid, references itself
        directly or indirectly, or would break a dependent view.
        """
        name, definitions = name.lower(), self.views()
        if not re.fullmatch(r"[a-z_][a-z0-9_]*", name) or self.tables_named_in(name):
            raise ViewError(f"{name!r} is not usable as the name of a view")
        if name in definitions and not replace:
            raise ViewError(f"There already is a view {name}")
        try:
            self.spark._jsparkSession.sessionState().sqlParser().parseQuery(sql)
            for view in (name, *self._built_on(name)):
                self._answer(
                    f"TABLE `{view}`", {}, {}, definitions | {name: sql}, within=()
                )
            external_refs = [
                ref
                for ref in self.relations_behind(sql) - definitions.keys()
                if not self.tables_named_in(ref)
            ]
        except AnalysisException as error:
            raise ViewError(f"Cannot save view {name}: {error}") from error
        if external_refs:
            raise ViewError(
                f"Cannot save view {name}: another session would not find {', '.join(sorted(external_refs))}"
            )
        self._views.change(name, sql)

    def drop_view(self, name: str) -> None:
        """Drop a saved view that has no dependent views. Tables are not affected."""
        name = name.lower()
        if name not in self.views():
            raise ViewError(f"There is no view {name}")
        if dependent_views := self._built_on(name):
            raise ViewError(f"View {name} is used by {', '.join(dependent_views)}")
        self._views.change(name, None)
        self.spark.catalog.dropTempView(name)

    def relations_behind(self, sql: str) -> set[str]:
        """Return the names of all relations ``sql`` reads, directly or through saved views, including those views."""
        definitions, visited, pending = (
            self.views(),
            set(),
            find_referenced_relations(self.spark, sql),
        )
        while pending:
            visited |= pending
            pending = {
                name
                for view in pending & definitions.keys()
                for name in find_referenced_relations(self.spark, definitions[view])
            }
            pending -= visited
        return visited

    def _built_on(self, name: str) -> list[str]:
        return [
            view
            for view, sql in self.views().items()
            if name in self.relations_behind(sql)
        ]

    def _answer(
        self,
        query: str,
        args: Mapping[str, Any],
        resolved_views: dict[str, DataFrame],
        definitions: Mapping[str, str],
        within: tuple[str, ...],
    ) -> DataFrame:
        """Run a query, memoising views in ``resolved_views``. ``within`` is the resolution stack, to detect cycles."""
        referenced_views = (
            find_referenced_relations(self.spark, query) & definitions.keys()
            if _extract_sql_tokens(query) & definitions.keys()
            else ()
        )
        for view in referenced_views:
            if view in within:
                raise ViewError(
                    f"Views would refer to each other in a circle: {' -> '.join([*within, view])}"
                )
            if view not in resolved_views:
                resolved_views[view] = self._answer(
                    definitions[view], {}, resolved_views, definitions, (*within, view)
                )
        views = {
            view: table.read() for view, table in self.tables_named_in(query).items()
        } | resolved_views
        with _view_lock:
            for stale_view in (_extract_sql_tokens(query) & _registered_views) - set(
                views
            ):
                self.spark.catalog.dropTempView(stale_view)
            _register_temp_views(views)
            return self.spark.sql(query, args=dict(args))

    def _discover(
        self, name_filter: Callable[[str], bool]
    ) -> dict[tuple[str, str], Table | DeltaTable]:
        table_ids = [
            (zone, name)
            for zone in self._folder.entries(folders_only=True)
            for name in self._folder.entries(zone, folders_only=True)
            if _NAME.fullmatch(zone)
            and _NAME.fullmatch(name)
            and name_filter(to_view_name(zone, name))
        ]
        candidates = {table_id: self.table(*table_id) for table_id in table_ids}
        existing_tables = {
            table_id: table for table_id, table in candidates.items() if table.exists()
        }
        if len({to_view_name(*table_id) for table_id in existing_tables}) < len(
            existing_tables
        ):
            raise ValueError(
                f"Some of these tables have the same name in SQL: {sorted(existing_tables)}"
            )
        return existing_tables


def _register_temp_views(views: Mapping[str, DataFrame]) -> None:
    with _view_lock:
        for view, df in views.items():
            df.createOrReplaceTempView(view)
        _registered_views.update(views)


def _extract_sql_tokens(sql: str) -> set[str]:
    return set(re.findall(r"\w+", sql.lower()))
