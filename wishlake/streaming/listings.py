"""Listing tables that are updated incrementally as new bronze files arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, sha2, struct, to_json, unhex

from wishlake import duckdb_sql
from wishlake.datasets import create_empty_lake
from wishlake.functions.cleaners import clean_timestamp
from wishlake.functions.values import flag_absent
from wishlake.lake import BRONZE, SILVER, Table
from wishlake.operators.columns import drop_matching
from wishlake.operators.joins import join_on
from wishlake.operators.merge import latest_per_key
from wishlake.plans.silver import BRONZE_TO_SILVER_SQL, clean_listings
from wishlake.sources.bronze import DELIVERY_ID, EMITTED_AT, INGESTION_PREFIX
from wishlake.sources.documents import LISTING_SCHEMA
from wishlake.streaming.replay import replay_listings
from wishlake.streaming.runner import (
    DEFAULT_BUCKETS,
    PartitionLayout,
    merge_batch,
    run_available_now,
)

ENTRY_KEY = ["wishlist_id", "product_id"]

# A document's ID and its crawled fields.
CONTENT_COLUMNS = ["_id", *(name.lower() for name in LISTING_SCHEMA.names)]

_DIGEST_COLUMN = "content_digest"


def refresh_silver(bronze: DataFrame, target: Table, compat: bool = False) -> None:
    """Clean and append new files from a bronze stream. Equivalent to a full rebuild if bronze is append-only."""
    run_available_now(clean_listings(bronze, compat), target, target.append)


def append_new_content(bronze: DataFrame, target: Table) -> None:
    """Append documents deduplicated by ID and content, regardless of how late a duplicate arrives."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # In-batch deduplication and the anti join against the target both key on the digest, so they share one shuffle.
        deduplicated = batch.withColumn(
            _DIGEST_COLUMN, _content_digest(batch)
        ).dropDuplicates([_DIGEST_COLUMN])
        if target.exists():
            # IDs are prefixed with their creation time, so this range filter skips Parquet files of older documents.
            min_id, max_id = batch.agg(F.min("_id"), F.max("_id")).first()
            existing = target.read().where(
                col("_id").between(min_id, max_id) | isnull("_id")
            )
            deduplicated = join_on(
                deduplicated,
                existing.select(_DIGEST_COLUMN),
                [_DIGEST_COLUMN],
                "left_anti",
            )
        target.append(deduplicated, batch_id)

    run_available_now(bronze.select(*CONTENT_COLUMNS), target, apply_batch)


def upsert_current_listings(
    bronze: DataFrame, target: Table, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Upsert the most recently crawled row for each wishlist entry, ignoring late-arriving older crawls."""
    get_latest = partial(
        latest_per_key,
        keys=ENTRY_KEY,
        order=["reference_date", EMITTED_AT, DELIVERY_ID],
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        entries = batch.select(
            *ENTRY_KEY,
            clean_timestamp("createdat").alias("reference_date"),
            "title",
            "price",
            flag_absent("availability").alias("is_available"),
            EMITTED_AT,
            DELIVERY_ID,
        ).dropna(subset=[*ENTRY_KEY, "reference_date"])
        merge_batch(
            target,
            get_latest(entries),
            batch_id,
            get_latest,
            PartitionLayout.hash_buckets(ENTRY_KEY, buckets),
            ENTRY_KEY,
        )

    run_available_now(bronze, target, apply_batch)


def _content_digest(df: DataFrame) -> Column:
    """Return the SHA-256 digest of all columns. Adding 0.0 to doubles normalizes -0.0 to 0.0."""
    values = [
        (col(name) + 0.0).alias(name) if data_type == "double" else name
        for name, data_type in df.dtypes
    ]
    return unhex(sha2(to_json(struct(*values)), 256))


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table over several incremental runs, each cleaning only new files, and return it."""
    silver = create_empty_lake(spark).table(SILVER, "listings_incremental")
    replay_listings(spark, data_dir, ["*"], partial(refresh_silver, target=silver))
    return silver.read()


def stream_dedupe_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents over several incremental runs and return the distinct rows."""
    distinct = create_empty_lake(spark).table(BRONZE, "listings_distinct")
    replay_listings(
        spark, data_dir, CONTENT_COLUMNS, partial(append_new_content, target=distinct)
    )
    return distinct.read().drop(_DIGEST_COLUMN)


def stream_current_listings(
    spark: SparkSession, data_dir: str, buckets: int = 8
) -> DataFrame:
    """Upsert listings over several incremental runs and return the latest state of each wishlist entry."""
    current = create_empty_lake(spark).table(SILVER, "current_listings")
    columns = [
        *ENTRY_KEY,
        "createdat",
        "title",
        "price",
        "availability",
        EMITTED_AT,
        DELIVERY_ID,
    ]
    replay_listings(
        spark,
        data_dir,
        columns,
        partial(upsert_current_listings, target=current, buckets=buckets),
    )
    return drop_matching(current.read(), INGESTION_PREFIX)


INCREMENTAL_REFRESH_SQL = BRONZE_TO_SILVER_SQL

STREAM_DEDUPE_DOCUMENTS_SQL = """
    SELECT DISTINCT _id, wishlist_id, product_id, title, category, price, createdat, added_date, availability,
           review_stars, review_count, sellers_price, delivery_price
    FROM bronze_listings
"""

STREAM_CURRENT_LISTINGS_SQL = f"""
    SELECT wishlist_id, product_id, crawl_time AS reference_date, title, price, availability IS NULL AS is_available
    FROM {duckdb_sql.LISTINGS}
    WHERE wishlist_id IS NOT NULL AND product_id IS NOT NULL AND crawl_time IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY wishlist_id, product_id ORDER BY crawl_time DESC, _airbyte_emitted_at DESC, _airbyte_ab_id DESC)
"""
