"""Helpers for running jobs directly on a data folder that stores each source table as ``<name>.parquet``.

Most jobs have an entry point of the form ``job(spark, data_dir)``. Jobs that write output use their own lake
in the shared scratch folder, so the data folder is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wishlake.lake import BRONZE, LOGS, STAGING, Lake
from wishlake.scratch import new_scratch_path

# Maps each source table in a data folder to its (zone, name) in the lake.
TABLE_ADDRESSES = {
    "bronze_listings": (BRONZE, "listings"),
    "products": (BRONZE, "products"),
    "product_changes": (BRONZE, "product_changes"),
    "wishlists": (BRONZE, "wishlists"),
    "price_watches": (BRONZE, "price_watches"),
    "categories": (BRONZE, "categories"),
    "alert_rules": (BRONZE, "alert_rules"),
    "staged_documents": (STAGING, "exports"),
    "crawled_pages": (STAGING, "pages"),
    "uploaded_files": (STAGING, "uploads"),
    "inbox_files": (STAGING, "inbox"),
    "report_logs": (LOGS, "report_runs"),
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def create_empty_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_scratch_path(spark, "lake"))


def create_lake_from_folder(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Lake:
    """Create a lake and register the given tables from ``data_dir`` without copying any data."""
    lake = create_empty_lake(spark)
    for table_name in table_names:
        lake.table(*TABLE_ADDRESSES[table_name]).register(
            table_path(data_dir, table_name)
        )
    return lake
