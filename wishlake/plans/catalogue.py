"""Maintain the product catalogue and its SCD Type 2 history from the change feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, lit

from wishlake import duckdb_sql
from wishlake.datasets import create_empty_lake, create_lake_from_folder, read_table
from wishlake.functions.times import timestamp_ntz_lit
from wishlake.lake import BRONZE, SILVER, Lake, Table
from wishlake.operators.merge import (
    diff_rows,
    latest_per_key,
    merge_rows,
    find_duplicate_keys,
    build_scd2_history,
)
from wishlake.scratch import Workspace

CATALOGUE = "catalogue"

# Product columns included in the change feed.
TRACKED_COLUMNS = ("title", "publisher", "category_id", "list_price")


def is_delete() -> Column:
    return col("change_type") == "delete"


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest change per product by log position, regardless of late or duplicate delivery."""
    return latest_per_key(feed, ["product_id"], ["change_id"])


def merge_change_batch(
    catalogue: Table, changes: DataFrame, products: DataFrame | None = None
) -> None:
    """Merge a batch into the catalogue as is. A batch with duplicate product ids is rejected before any write.

    When a deleted product is reinserted, columns missing from the feed are restored from ``products``, the initial
    snapshot, which defaults to version 0 of the catalogue.
    """
    source_df = changes.withColumnsRenamed({"changed_at": "updated_at"})
    target_df = catalogue.read()
    if set(target_df.columns) - set(source_df.columns) and (
        products is not None or catalogue.current().number > 0
    ):
        initial_df = catalogue.read(0) if products is None else products
        upserted_df = initial_df.join(
            source_df.where(~is_delete()), "product_id", "left_semi"
        )
        reinserted_df = upserted_df.join(target_df, "product_id", "left_anti").drop(
            *set(initial_df.columns) - set(target_df.columns)
        )
        target_df = target_df.unionByName(reinserted_df, allowMissingColumns=True)
    catalogue.overwrite(
        merge_rows(target_df, source_df, ["product_id"], delete=is_delete())
    )


def merge_change_feed(
    catalogue: Table, feed: DataFrame, products: DataFrame | None = None
) -> None:
    """Merge the latest change per product, materialized once for both the duplicate key check and the merge."""
    with Workspace(feed.sparkSession, "merge") as workspace:
        merge_change_batch(
            catalogue, workspace.stash(get_latest_changes(feed), "winners"), products
        )


def build_product_states(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Union each product's initial state, which has a null ``change_id``, with all its changes."""
    initial_states = products.select(
        "product_id", *TRACKED_COLUMNS, "updated_at", lit(False).alias("is_deleted")
    )
    changed_states = feed.select(
        "product_id",
        *TRACKED_COLUMNS,
        col("changed_at").alias("updated_at"),
        is_delete().alias("is_deleted"),
        "change_id",
    )
    return initial_states.unionByName(changed_states, allowMissingColumns=True)


def catalogue_as_of(
    products: DataFrame, feed: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the catalogue after applying changes made strictly before ``as_of``, or all changes if it is None."""
    changes = (
        feed
        if as_of is None
        else feed.where(col("changed_at") < timestamp_ntz_lit(as_of))
    )
    latest_states = latest_per_key(
        build_product_states(products, changes), ["product_id"], ["change_id"]
    )
    return latest_states.where("NOT is_deleted").drop("is_deleted", "change_id")


def diff_versions(catalogue: Table, old_version: int, new_version: int) -> DataFrame:
    """Return the products added, removed or changed between two table versions, with their old and new prices."""
    differences = diff_rows(
        catalogue.read(old_version),
        catalogue.read(new_version),
        ["product_id"],
        TRACKED_COLUMNS,
    )
    price_exprs = ("old.list_price AS old_price", "new.list_price AS new_price")
    return differences.selectExpr("product_id", "difference", *price_exprs)


def publish_history(lake: Lake) -> Table:
    """Publish the SCD Type 2 history: one row per product version, with its validity period."""
    products, feed = (
        lake.table(BRONZE, name).read() for name in ("products", "product_changes")
    )
    states = build_product_states(products, feed).distinct()
    history = lake.table(SILVER, "product_history")
    history.overwrite(
        build_scd2_history(
            states,
            "product_id",
            "change_id",
            "updated_at",
            TRACKED_COLUMNS,
            col("is_deleted"),
        )
    )
    return history


def merge_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the catalogue from the products table, merge the full change feed, and return the new version."""
    catalogue = create_empty_lake(spark).table(SILVER, CATALOGUE)
    products = read_table(spark, data_dir, "products")
    catalogue.overwrite(
        products.select("product_id", *TRACKED_COLUMNS, "updated_at", "released_on")
    )
    merge_change_feed(catalogue, read_table(spark, data_dir, "product_changes"))
    return catalogue.read()


def merge_conflict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product ids duplicated within a daily batch, which would make ``merge_change_batch`` reject the batch."""
    return find_duplicate_keys(
        read_table(spark, data_dir, "product_changes"),
        ["batch_id", "product_id"],
        count_distinct("change_id").alias("distinct_changes"),
        F.max("change_id").alias("last_change_id"),
        bool_or(is_delete()).alias("has_delete"),
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the catalogue's history table."""
    return publish_history(
        create_lake_from_folder(spark, data_dir, "products", "product_changes")
    ).read()


MERGE_PRODUCT_CHANGES_SQL = f"""
    SELECT merged.* EXCLUDE (last_change_id), products.released_on
    FROM {duckdb_sql.catalogue_before_sql()} AS merged LEFT JOIN products USING (product_id)
"""

MERGE_CONFLICT_CHECK_SQL = """
    SELECT batch_id, product_id, count(*) AS change_rows, count(DISTINCT change_id) AS distinct_changes,
           max(change_id) AS last_change_id, bool_or(change_type = 'delete') AS has_delete
    FROM product_changes
    GROUP BY batch_id, product_id
    HAVING count(*) > 1
"""

PRODUCT_HISTORY_SQL = """
    WITH states AS (
        SELECT product_id, NULL::BIGINT AS change_id, updated_at AS since,
               struct_pack(title, publisher, category_id, list_price) AS state
        FROM products
        UNION
        SELECT product_id, change_id, changed_at,
               CASE WHEN change_type <> 'delete' THEN struct_pack(title, publisher, category_id, list_price) END
        FROM product_changes),
    remaining AS (
        SELECT * FROM states
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY change_id NULLS FIRST)),
    periods AS (
        SELECT *, lead(since) OVER (PARTITION BY product_id ORDER BY change_id NULLS FIRST) AS valid_to FROM remaining)
    SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY change_id NULLS FIRST)::INT AS version_no,
           state.title, state.publisher, state.category_id, state.list_price,
           since AS valid_from, valid_to, valid_to IS NULL AS is_current
    FROM periods
    WHERE state IS NOT NULL
"""
