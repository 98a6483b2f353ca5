"""Key-based deduplication, upserts and change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from wishlake.operators.columns import quoted
from wishlake.operators.ordered import OrderedGroups, max_before, min_after, sum_before

_MAX_KEYS_IN_ERROR = 5


class MergeConflictError(ValueError):
    """Raised when a batch of changes has duplicate keys, which would make the result depend on row order."""


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *measures: Column
) -> DataFrame:
    """Return the row with the highest ``order`` for each key, followed by any per-key aggregates in ``measures``.

    Uses an aggregate instead of a window so that hot keys are reduced to one row per task before the shuffle.
    """
    value_cols = [quoted(name) for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order)).alias("_latest"), *measures
    )
    output_cols = [
        name if name in keys else f"_latest.{quoted(name)}" for name in rows.columns
    ]
    return latest.select(*output_cols, *latest.columns[len(keys) + 1 :])


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Return duplicate keys with their row count (``change_rows``) and any aggregates in ``measures``."""
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("change_rows"), *measures)
        .where("change_rows > 1")
    )


def merge_rows(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    delete: Column | None = None,
) -> DataFrame:
    """Merge ``changes`` into ``target``, deleting keys where ``delete`` is true and upserting the rest.

    Columns missing from ``changes`` keep their values and are null in inserted rows; columns missing from ``target``
    are ignored. Key matching is null-safe. Eagerly raises ``MergeConflictError`` if ``changes`` has duplicate keys.
    """
    conflicts = (
        find_duplicate_keys(changes, keys).select(*keys).take(_MAX_KEYS_IN_ERROR)
    )
    if conflicts:
        raise MergeConflictError(
            f"Some keys have more than one change, such as {[tuple(key) for key in conflicts]}"
        )

    is_delete = lit(False) if delete is None else coalesce(delete, lit(False))
    join_condition = [
        equal_null(f"old.{quoted(key)}", f"new.{quoted(key)}") for key in keys
    ]
    joined = target.alias("old").join(
        changes.withColumn("_removes", is_delete).alias("new"), join_condition, "full"
    )

    def merge_column(name: str) -> Column:
        old = col(f"old.{quoted(name)}")
        new = col(f"new.{quoted(name)}")
        return (
            when(isnull("_removes"), old).otherwise(new).alias(name)
            if name in changes.columns
            else old
        )

    return joined.where("_removes IS NOT TRUE").select(
        *map(merge_column, target.columns)
    )


def diff_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return one row per ``added``, ``removed`` or ``changed`` key, with structs of its old and new values."""
    before = old_df.select(
        struct(*keys).alias("_key"), struct(*compare_cols).alias("old")
    )
    after = new_df.select(
        struct(*keys).alias("_key"), struct(*compare_cols).alias("new")
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    changes = before.join(after, "_key", "full").where(~equal_null("old", "new"))
    return changes.select("_key.*", change_type.alias("difference"), "old", "new")


def build_scd2_history(
    states: DataFrame,
    key: str,
    sequence: str,
    since: str,
    value_cols: Sequence[str],
    is_deleted: Column,
) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD2) table from each key's states in ``sequence`` order.

    Consecutive duplicate states are dropped. A state where ``is_deleted`` is true closes the current version without
    opening a new one. A null ``sequence`` sorts first.
    """
    state = when(~coalesce(is_deleted, lit(False)), struct(*value_cols))
    ordered = OrderedGroups.of(
        states.select(key, sequence, since, state.alias("_state")), [key], [sequence]
    )
    versions = (
        ordered.with_running(_previous=max_before(struct(sequence, "_state")))
        .where(~equal_null("_state", "_previous._state"))
        .with_running(
            _earlier=sum_before(isnotnull("_state").cast("int")),
            _next=min_after(struct(sequence, since)),
        )
        .rows()
    )
    return versions.where(isnotnull("_state")).select(
        key,
        (col("_earlier") + 1).cast("int").alias("version_no"),
        "_state.*",
        col(since).alias("valid_from"),
        col("_next")[since].alias("valid_to"),
        isnull("_next").alias("is_current"),
    )
