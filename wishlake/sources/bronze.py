"""Ingestion into the bronze zone, which stores raw rows along with load metadata."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, to_date, trunc

from wishlake.functions.times import timestamp_ntz_lit
from wishlake.lake import Table
from wishlake.lake.table import FileSubset
from wishlake.lake.versions import Version, VersionStore
from wishlake.operators.joins import lookup_join

# Ingestion metadata columns. The names match existing bronze data and all start with INGESTION_PREFIX.
INGESTION_PREFIX = "_airbyte"
DELIVERY_ID = "_airbyte_ab_id"
BATCH_ID = "_airbyte_batch_id"
EMITTED_AT = "_airbyte_emitted_at"
ADDITIONAL_PROPERTIES = "_airbyte_additional_properties"


def add_ingestion_columns(
    df: DataFrame,
    batch_id: int | Column,
    emitted_at: datetime | Column,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Add the ingestion metadata columns.

    ``identity`` lists the columns that uniquely identify a row within a batch. If given, each row also gets a
    deterministic delivery id, so a retried task writes the same ids.
    """
    batch_id = lit(batch_id).cast("bigint")
    columns = {DELIVERY_ID: concat_ws("-", batch_id, *identity)} if identity else {}
    columns[BATCH_ID] = batch_id
    columns[EMITTED_AT] = (
        emitted_at if isinstance(emitted_at, Column) else timestamp_ntz_lit(emitted_at)
    )
    return df.withColumns(columns)


def land_batch(
    df: DataFrame,
    table: Table,
    batch_id: int,
    emitted_at: datetime,
    identity: Sequence[str] = (),
    notes: Mapping[str, Any] | None = None,
) -> bool:
    """Append ``df`` to a bronze table as one batch with ingestion metadata. Return False if it was already loaded."""
    return bool(
        table.append(
            add_ingestion_columns(df, batch_id, emitted_at, identity), batch_id, notes
        )
    )


@contextmanager
def unread_rows(source: Table, target: Table) -> Iterator[DataFrame]:
    """Yield rows from ``source`` files that no completed load into ``target`` has read. Other files are not scanned.

    Progress is committed when the block exits without error. After an interrupted load or a source rewrite, some rows
    may already be loaded, so callers must still deduplicate by batch id or with ``filter_new_rows``. A restored or
    replaced target may have lost rows, so all files are reprocessed for it.
    """
    progress = VersionStore(target.folder, "_read")
    source_files = source.part()
    checkpoint = progress.latest() or Version()
    processed = (
        set(checkpoint.folders)
        if checkpoint.lineage == target.current().lineage
        else set()
    )
    folders = [folder for folder in source_files.folders if folder not in processed]
    external_files = {
        file_id: uri
        for file_id, uri in source_files.external_files.items()
        if file_id not in processed
    }
    yield source.read_part(FileSubset(source_files.version, folders, external_files))
    if folders or external_files:
        progress.publish(
            checkpoint,
            folders=[*source_files.folders, *source_files.external_files],
            lineage=target.current().lineage,
        )


def filter_new_rows(table: Table, df: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` has never been in the table, for incremental loads from sources without batches."""
    stored_dfs = [
        source.read() for source in (table, _former_keys(table)) if source.exists()
    ]
    key_dfs = [
        stored_df.select(key) for stored_df in stored_dfs if key in stored_df.columns
    ]
    if not key_dfs:
        return df
    # Keys mostly increase over time, so a range filter lets Parquet predicate pushdown skip earlier loads.
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    keys_in_range = reduce(DataFrame.union, key_dfs).where(
        col(key).between(min_key, max_key)
    )
    return lookup_join(df, keys_in_range.distinct(), key, "left_anti")


def record_seen_keys(table: Table, key: str) -> None:
    """Record a table's keys before rows are deleted, so ``filter_new_rows`` keeps them from being re-ingested."""
    df = table.read()
    key_history = _former_keys(table)
    if key in df.columns:
        key_history.append(
            filter_new_rows(key_history, df.select(key).dropna().distinct(), key)
        )


def _former_keys(table: Table) -> Table:
    return Table(table.spark, f"{table.path}/_former_keys")


def load_date() -> Column:
    return to_date(EMITTED_AT)


def load_month() -> Column:
    return trunc(load_date(), "month")
