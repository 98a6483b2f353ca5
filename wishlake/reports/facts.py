"""Base transformations of raw listings shared by most reports.

Aggregating to one row per product and day also protects windows partitioned by product from data skew: no matter
how many listings a product has, its partition size is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, to_date

from wishlake.datasets import read_table
from wishlake.functions.cleaners import clean_timestamp
from wishlake.functions.values import is_usable_amount
from wishlake.operators.columns import with_column_once


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_listings")


def filter_crawled_listings(listings: DataFrame, *required_columns: str) -> DataFrame:
    """Add ``crawl_time`` and ``crawl_date``, dropping rows where the parsed time or any required column is null."""
    for name in required_columns:
        listings = listings.where(isnotnull(name))
    parsed_df = with_column_once(
        listings, "crawl_time", clean_timestamp("createdat")
    ).where(isnotnull("crawl_time"))
    return parsed_df.withColumn("crawl_date", to_date("crawl_time"))


def priced(listings: DataFrame) -> DataFrame:
    """Filter to listings with a finite, positive price."""
    return listings.where(is_usable_amount("price"))


def daily_prices(listings: DataFrame) -> DataFrame:
    """Return the minimum valid ``price`` per product and ``crawl_date``."""
    grouped = filter_crawled_listings(priced(listings), "product_id").groupBy(
        "product_id", "crawl_date"
    )
    return grouped.agg(F.min("price").alias("price"))
