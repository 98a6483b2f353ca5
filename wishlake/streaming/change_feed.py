"""Maintain the catalogue from a change data capture (CDC) feed with late, duplicate and out-of-order events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wishlake import duckdb_sql
from wishlake.datasets import create_empty_lake, read_table
from wishlake.lake import SILVER, Table
from wishlake.operators.joins import lookup_join
from wishlake.operators.merge import latest_per_key
from wishlake.plans.catalogue import TRACKED_COLUMNS, is_delete
from wishlake.streaming.replay import replay
from wishlake.streaming.runner import (
    DEFAULT_BUCKETS,
    PartitionLayout,
    merge_batch,
    run_available_now,
)

_KEY = ["product_id"]
_latest = partial(latest_per_key, keys=_KEY, order=["last_change_id"])


def initialize_catalogue(
    products: DataFrame, catalogue: Table, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Bootstrap the catalogue from a product snapshot before applying the change feed. No-op if it already exists."""
    if not catalogue.exists():
        snapshot = products.select(
            *_KEY, *TRACKED_COLUMNS, lit(None).cast("bigint").alias("last_change_id")
        )
        layout = PartitionLayout.hash_buckets(_KEY, buckets)
        catalogue.overwrite(
            layout.gather(snapshot), layout.partition, layout.note_for(catalogue)
        )


def follow_change_feed(
    feed: DataFrame, catalogue: Table, deletions: Table, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Merge each batch of changes into the catalogue, keeping the row with the highest ``change_id`` per product.

    ``deletions`` stores tombstones with each delete's log position, so an older change cannot restore a product. It is
    written first, and is a separate table so that catalogue readers never see a deleted product.
    """

    def resolve_changes(df: DataFrame, tombstones: DataFrame) -> DataFrame:
        versions = df.withColumn("is_deleted", lit(False)).unionByName(
            tombstones.withColumn("is_deleted", lit(True)), allowMissingColumns=True
        )
        return (
            latest_per_key(versions, _KEY, ["last_change_id", "is_deleted"])
            .where("NOT is_deleted")
            .drop("is_deleted")
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumnsRenamed({"change_id": "last_change_id"})
        deletions.append(
            _latest(changes.where(is_delete()).select(*_KEY, "last_change_id")),
            batch_id,
        )
        latest_changes = _latest(
            changes.select(*_KEY, *TRACKED_COLUMNS, "last_change_id")
        )
        combine = partial(
            resolve_changes,
            tombstones=lookup_join(
                deletions.read(), batch.select(*_KEY), *_KEY, "left_semi"
            ),
        )
        merge_batch(
            catalogue,
            latest_changes,
            batch_id,
            combine,
            PartitionLayout.hash_buckets(_KEY, buckets),
            _KEY,
        )

    run_available_now(feed, catalogue, apply_batch)


def stream_merge_product_changes(
    spark: SparkSession, data_dir: str, buckets: int = 8
) -> DataFrame:
    """Apply the change feed's daily batches in order over several incremental runs and return the catalogue."""
    lake = create_empty_lake(spark)
    catalogue = lake.table(SILVER, "live_catalogue")
    deletions = lake.table(SILVER, "live_catalogue_deletions")
    initialize_catalogue(read_table(spark, data_dir, "products"), catalogue, buckets)
    job = partial(
        follow_change_feed, catalogue=catalogue, deletions=deletions, buckets=buckets
    )
    replay(read_table(spark, data_dir, "product_changes"), col("batch_id"), ["*"], job)
    return catalogue.read()


STREAM_MERGE_PRODUCT_CHANGES_SQL = (
    f"SELECT * EXCLUDE (updated_at) FROM {duckdb_sql.catalogue_before_sql()}"
)
