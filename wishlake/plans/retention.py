"""Retention jobs that delete expired documents, old run logs and rows belonging to closed wish lists.

Each job publishes the remaining rows as a new version. Deleted rows stay in older versions until the table is vacuumed.
A table attached to an externally loaded folder remains attached.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wishlake.datasets import create_lake_from_folder
from wishlake.functions.times import timestamp_ntz_lit
from wishlake.lake import BRONZE, LOGS, STAGING, Lake, Table
from wishlake.operators.joins import lookup_join
from wishlake.operators.retention import (
    STAGING_TTL_SECONDS,
    expire_rows,
    expire_rows_by_policy,
)
from wishlake.plans.alerts import RUN_LOG
from wishlake.sources.bronze import record_seen_keys
from wishlake.sources.documents import EXPORTS


def expire_staging(
    lake: Lake,
    as_of: datetime,
    ttl_seconds: int = STAGING_TTL_SECONDS,
    name: str = EXPORTS,
) -> Table:
    """Delete staged rows whose TTL expired at or before ``as_of``."""
    staging_table = lake.table(STAGING, name)
    record_seen_keys(staging_table, "page_id")
    staging_table.keep_rows(lambda df: expire_rows(df, "stored_at", as_of, ttl_seconds))
    return staging_table


def prune_run_logs(lake: Lake, as_of: datetime) -> Table:
    """Delete run logs past their rule's retention period. Keep logs whose rule is missing or has no retention set."""
    logs = lake.table(LOGS, RUN_LOG)
    rules = lake.table(BRONZE, "alert_rules").read()
    logs.keep_rows(
        lambda df: expire_rows_by_policy(
            df, "scheduled_at", as_of, rules, "rule_id", "log_retention_days"
        )
    )
    return logs


def delete_closed_lists(lake: Lake, table: Table, as_of: datetime) -> Table:
    """Delete rows from ``table`` that belong to wish lists closed at or before ``as_of``."""
    wishlists = lake.table(BRONZE, "wishlists").read()
    closed_ids = wishlists.where(col("closed_at") <= timestamp_ntz_lit(as_of)).select(
        "wishlist_id"
    )
    table.keep_rows(lambda df: lookup_join(df, closed_ids, "wishlist_id", "left_anti"))
    return table


def expire_staged_documents(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2019, 3, 11)
) -> DataFrame:
    """Enforce the three-day staging retention period and return the remaining rows."""
    return expire_staging(
        create_lake_from_folder(spark, data_dir, "staged_documents"), as_of
    ).read()


def prune_report_logs(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2019, 3, 1)
) -> DataFrame:
    """Enforce each alert rule's log retention period and return the remaining logs."""
    return prune_run_logs(
        create_lake_from_folder(spark, data_dir, "report_logs", "alert_rules"), as_of
    ).read()


def delete_closed_wishlists(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2019, 3, 1)
) -> DataFrame:
    """Delete the listings of closed wish lists from the published table, and return its main columns."""
    lake = create_lake_from_folder(spark, data_dir, "bronze_listings", "wishlists")
    remaining_df = delete_closed_lists(
        lake, lake.table(BRONZE, "listings"), as_of
    ).read()
    return remaining_df.select(
        "_airbyte_ab_id", "_id", "wishlist_id", "product_id", "price"
    )


EXPIRE_STAGED_DOCUMENTS_SQL = """
    SELECT * FROM staged_documents
    WHERE stored_at IS NULL OR stored_at > TIMESTAMP '2019-03-11' - to_seconds(259200)
"""

PRUNE_REPORT_LOGS_SQL = """
    SELECT report_logs.*
    FROM report_logs LEFT JOIN alert_rules USING (rule_id)
    WHERE log_retention_days IS NULL OR scheduled_at > TIMESTAMP '2019-03-01' - to_days(log_retention_days)
"""

DELETE_CLOSED_WISHLISTS_SQL = """
    SELECT _airbyte_ab_id, _id, wishlist_id, product_id, price
    FROM bronze_listings
    ANTI JOIN (SELECT wishlist_id FROM wishlists WHERE closed_at <= TIMESTAMP '2019-03-01') USING (wishlist_id)
"""
