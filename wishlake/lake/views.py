"""Store a lake's view definitions and find the relations that a SQL statement references."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from wishlake.lake.files import Folder
from wishlake.lake.versions import Version, VersionStore

# Placeholder for a relation whose name is computed at query time.
COMPUTED_NAME = "(computed)"


class ViewError(ValueError):
    """Raised when a view cannot be saved, read or dropped."""


class ViewStore:
    """Stores view definitions by name. Each change writes all definitions to one new file, making it atomic."""

    def __init__(self, lake_folder: Folder):
        self._files = VersionStore(lake_folder, "_views")

    def definitions(self) -> dict[str, str]:
        return (self._files.latest() or Version()).notes

    def change(self, name: str, sql: str | None) -> None:
        """Create or replace a view definition, or drop it if ``sql`` is None."""
        base = self._files.latest() or Version()
        definitions = {
            view: query
            for view, query in sorted((base.notes | {name: sql}).items())
            if query is not None
        }
        self._files.publish(base, notes=definitions)


def find_referenced_relations(spark: SparkSession, sql: str) -> set[str]:
    """Return the lowercase names of the tables and views that a statement reads, using Spark's SQL parser.

    Names that only refer to CTEs are excluded.
    """
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
    substituted_plan = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.analysis.CTESubstitution"
    ).apply(plan)
    tree = substituted_plan.treeString(True, False, 2**31 - 1, False, False)
    names = {
        name.lower().replace(", ", ".")
        for name in re.findall(r"UnresolvedRelation \[(.*?)\], \[", tree)
    }
    return names | ({COMPUTED_NAME} if "UnresolvedIdentifier" in tree else set())
