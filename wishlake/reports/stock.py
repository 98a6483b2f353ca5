"""Stock reports: out-of-stock periods and the accuracy of promised restock dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    desc,
    isnull,
    unix_date,
    when,
)

from wishlake import duckdb_sql
from wishlake.functions.cleaners import clean_promised_date
from wishlake.operators.columns import with_column_once
from wishlake.reports.facts import filter_crawled_listings, read_listings


def out_of_stock_spells(listings: DataFrame) -> DataFrame:
    """Return each run of consecutive crawl dates on which a product had no in-stock listing, with its restock date."""
    grouped = filter_crawled_listings(listings, "product_id").groupBy(
        "product_id", "crawl_date"
    )
    daily_stock = grouped.agg(bool_or(isnull("availability")).alias("in_stock"))
    # Gaps and islands: the next in-stock date uniquely identifies each of a product's out-of-stock periods.
    date_desc_window = Window.partitionBy("product_id").orderBy(desc("crawl_date"))
    restock_date = F.min(when(col("in_stock"), col("crawl_date"))).over(
        date_desc_window
    )
    stockouts = (
        daily_stock.withColumn("back_on", restock_date)
        .where("NOT in_stock")
        .groupBy("product_id", "back_on")
    )
    return stockouts.agg(
        F.min("crawl_date").alias("first_out"),
        F.max("crawl_date").alias("last_out"),
        count("*").alias("days_seen_out"),
    ).select("product_id", "first_out", "last_out", "days_seen_out", "back_on")


def promise_outcomes(listings: DataFrame) -> DataFrame:
    """Compare each promised restock date with the product's first in-stock date after the promise was first seen."""
    parsed_listings = with_column_once(
        filter_crawled_listings(listings, "product_id"),
        "promised_date",
        clean_promised_date("availability"),
    )
    in_stock_date = when(isnull("availability"), col("crawl_date")).alias("in_stock_on")
    # Build a single event timeline with one row per promised date and one per in-stock date.
    events = parsed_listings.groupBy("product_id", "promised_date", in_stock_date).agg(
        F.min("crawl_date").alias("first_seen")
    )
    date_desc_window = Window.partitionBy("product_id").orderBy(
        unix_date("first_seen").desc()
    )
    later_dates_window = date_desc_window.rangeBetween(Window.unboundedPreceding, -1)
    promises = events.withColumn(
        "back_on", F.min("in_stock_on").over(later_dates_window)
    ).where("promised_date IS NOT NULL")
    return promises.withColumn("days_late", datediff("back_on", "promised_date")).drop(
        "in_stock_on"
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the out-of-stock periods for each product."""
    return out_of_stock_spells(read_listings(spark, data_dir))


def restock_promise_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days late or early each restock was relative to its promised date."""
    return promise_outcomes(read_listings(spark, data_dir))


STOCKOUT_SPELLS_SQL = f"""
    WITH days AS (
        SELECT product_id, crawl_date, count(availability) = count(*) AS is_out
        FROM {duckdb_sql.LISTINGS} WHERE product_id IS NOT NULL AND crawl_date IS NOT NULL GROUP BY ALL),
    runs AS (
        SELECT *, lead(crawl_date) OVER by_date AS next_date, count(*) FILTER (NOT is_out) OVER by_date AS run_no
        FROM days WINDOW by_date AS (PARTITION BY product_id ORDER BY crawl_date))
    SELECT product_id, min(crawl_date) AS first_out, max(crawl_date) AS last_out, count(*) AS days_seen_out,
           last(next_date ORDER BY crawl_date) AS back_on
    FROM runs
    WHERE is_out
    GROUP BY product_id, run_no
"""

RESTOCK_PROMISE_ACCURACY_SQL = f"""
    WITH used AS (SELECT * FROM {duckdb_sql.LISTINGS} WHERE product_id IS NOT NULL AND crawl_date IS NOT NULL),
    promises AS (
        SELECT product_id, {duckdb_sql.promised_date("availability")} AS promised_date, min(crawl_date) AS first_seen
        FROM used GROUP BY ALL),
    outcomes AS (
        SELECT *, (SELECT min(crawl_date) FROM used
                   WHERE product_id = promises.product_id AND availability IS NULL AND crawl_date > first_seen
                  ) AS back_on
        FROM promises WHERE promised_date IS NOT NULL)
    SELECT *, (back_on - promised_date)::INTEGER AS days_late FROM outcomes
"""
