"""Bronze-to-silver job that cleans raw listings into a typed table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from wishlake import duckdb_sql
from wishlake.datasets import create_lake_from_folder
from wishlake.functions.cleaners import (
    NO_RATING,
    PORTUGUESE_MONTHS,
    clean_long_date,
    clean_promised_date,
    clean_rating,
    clean_timestamp,
)
from wishlake.functions.times import timestamp_ntz_lit
from wishlake.functions.values import flag_absent, flag_present
from wishlake.lake import BRONZE, SILVER, Lake, Table
from wishlake.operators.columns import drop_matching, require_columns
from wishlake.operators.parallelism import ensure_parallelism
from wishlake.sources.bronze import EMITTED_AT, INGESTION_PREFIX, load_date

LISTINGS = "listings"
DAILY_LISTINGS = "listings_by_load_date"
REQUIRED_COLUMNS = (
    "createdat",
    "added_date",
    "availability",
    "review_stars",
    "sellers_price",
    "delivery_price",
)

CATEGORY_REPORT = """
    SELECT category, count(*) AS listings, count_if(is_available) AS available,
           avg(nullif(review_stars, -1.0D)) AS avg_rating
    FROM silver_listings
    GROUP BY category
"""


def clean_listings(
    raw_df: DataFrame, compat: bool = False, months: Sequence[str] = PORTUGUESE_MONTHS
) -> DataFrame:
    """Convert each raw listing to a typed row, in batch or streaming mode. Extra columns pass through in place.

    This is a single projection of built-in expressions, with no shuffle or Python UDFs.
    """
    require_columns(raw_df, REQUIRED_COLUMNS)
    typed_columns = {
        "added_date": clean_long_date("added_date", months, compat),
        "review_stars": clean_rating("review_stars", compat=compat),
        "reference_date": clean_timestamp("createdat", compat),
        "is_available": flag_absent("availability"),
        "availability_date": clean_promised_date("availability", months, compat),
        "has_sellers": flag_present("sellers_price"),
        "has_delivery_tax": flag_present("delivery_price"),
    }
    return (
        drop_matching(raw_df, INGESTION_PREFIX)
        .withColumns(typed_columns)
        .withColumnsRenamed({"delivery_price": "delivery_tax_price"})
        .drop("_id", "createdat", "availability")
    )


def read_bronze(lake: Lake, name: str = LISTINGS) -> DataFrame:
    return ensure_parallelism(lake.table(BRONZE, name).read(), min_rows_per_task=10_000)


def publish_silver(
    lake: Lake, name: str = LISTINGS, compat: bool = False, delta: bool = False
) -> Table:
    """Fully refresh a silver table from the bronze table of the same name, overwriting it atomically."""
    silver_table = lake.table(SILVER, name, delta)
    silver_table.overwrite(clean_listings(read_bronze(lake, name), compat))
    return silver_table


def publish_silver_by_day(lake: Lake, compat: bool = False) -> Table:
    """Fully refresh the silver listings, partitioned by load date so that individual days can be backfilled."""
    silver_table = lake.table(SILVER, DAILY_LISTINGS)
    silver_table.overwrite(
        _clean_by_day(lake.table(BRONZE, LISTINGS).read(), compat),
        partition_by="load_date",
    )
    return silver_table


def backfill_days(lake: Lake, start: date, end: date, compat: bool = False) -> Table:
    """Reprocess load dates from ``start`` to ``end`` inclusive, overwriting only those partitions."""
    if end < start:
        raise ValueError(f"The range ends ({end}) before it starts ({start})")
    load_dates = [
        start + timedelta(days=offset) for offset in range((end - start).days + 1)
    ]
    loaded_at = col(EMITTED_AT)
    in_range = (loaded_at >= timestamp_ntz_lit(start)) & (
        loaded_at < timestamp_ntz_lit(end + timedelta(days=1))
    )
    raw_df = lake.table(BRONZE, LISTINGS).read().where(in_range)
    silver_table = lake.table(SILVER, DAILY_LISTINGS)
    silver_table.replace_partitions(
        _clean_by_day(raw_df, compat), "load_date", load_dates
    )
    return silver_table


def daily_completeness(silver_df: DataFrame) -> DataFrame:
    """Count total, timestamped and rated listings per load date to identify days that need a backfill."""
    return silver_df.groupBy("load_date").agg(
        count("*").alias("listings"),
        count("reference_date").alias("with_reference_date"),
        count_if(col("review_stars") != NO_RATING).alias("with_rating"),
    )


def _clean_by_day(raw_df: DataFrame, compat: bool) -> DataFrame:
    # Rebalance so that small partitions are written as one file and large ones are split across tasks.
    return clean_listings(
        raw_df.withColumn("load_date", load_date()).hint("rebalance", "load_date"),
        compat,
    )


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the silver listings using the corrected cleaning rules."""
    return publish_silver(
        create_lake_from_folder(spark, data_dir, "bronze_listings")
    ).read()


def bronze_to_silver_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the silver listings using the legacy cleaning rules."""
    return publish_silver(
        create_lake_from_folder(spark, data_dir, "bronze_listings"), compat=True
    ).read()


def silver_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver, then query the listing count, in-stock count and average known rating per category."""
    lake = create_lake_from_folder(spark, data_dir, "bronze_listings")
    publish_silver(lake)
    return lake.sql(CATEGORY_REPORT)


def _silver_sql(compat: bool) -> str:
    return f"""
    SELECT wishlist_id, product_id, title, category, price,
           {duckdb_sql.long_date_sql("added_date", compat)} AS added_date,
           coalesce({duckdb_sql.rating("review_stars", compat)}, -1.0) AS review_stars,
           review_count, sellers_price, delivery_price AS delivery_tax_price,
           {duckdb_sql.crawl_time("createdat", compat)} AS reference_date,
           availability IS NULL AS is_available,
           {duckdb_sql.promised_date("availability", compat)} AS availability_date,
           sellers_price IS NOT NULL AS has_sellers, delivery_price IS NOT NULL AS has_delivery_tax
    FROM bronze_listings
    """


BRONZE_TO_SILVER_SQL = _silver_sql(compat=False)

BRONZE_TO_SILVER_COMPAT_SQL = _silver_sql(compat=True)

SILVER_CATEGORY_REPORT_SQL = f"""
    SELECT category, count(*) AS listings, count(*) FILTER (availability IS NULL) AS available,
           avg(rating) AS avg_rating
    FROM {duckdb_sql.LISTINGS}
    GROUP BY category
"""
