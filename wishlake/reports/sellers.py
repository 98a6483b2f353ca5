"""Reports comparing sellers' uploaded price sheets with shop prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, ln, try_divide, when

from wishlake import duckdb_sql
from wishlake.datasets import read_table
from wishlake.functions.times import period_start
from wishlake.operators.asof import asof_join
from wishlake.reports.facts import daily_prices, read_listings
from wishlake.sources.uploads import (
    PRICE_SHEET_SCHEMA,
    UPLOADS_TO_BRONZE_SQL,
    parse_csv_lines,
    split_upload_lines,
)


def sellers_against_shop(price_sheets: DataFrame, listings: DataFrame) -> DataFrame:
    """Count all offers and those below the as-of shop price per seller and month, with the geometric mean ratio."""
    grouped_offers = price_sheets.where("price > 0 AND valid_from IS NOT NULL").groupBy(
        "seller", "product_id", "valid_from", col("price").cast("double")
    )
    shop_prices = daily_prices(listings).withColumnsRenamed({"price": "shop_price"})
    joined = asof_join(
        grouped_offers.count(),
        shop_prices,
        "product_id",
        time="valid_from",
        since="crawl_date",
    )

    offer_count = col("count")
    price_ratio = try_divide("price", "shop_price")
    compared_count = F.sum(when(price_ratio.isNotNull(), offer_count).otherwise(0))
    return joined.groupBy(
        "seller", period_start("valid_from", "month").alias("offer_month")
    ).agg(
        F.sum(offer_count).alias("offers"),
        compared_count.alias("compared"),
        F.sum(when(col("price") < col("shop_price"), offer_count).otherwise(0)).alias(
            "cheaper"
        ),
        exp(try_divide(F.sum(ln(price_ratio) * offer_count), compared_count)).alias(
            "price_ratio"
        ),
    )


def seller_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seller and shop prices. The ratio is a geometric mean, so one mistyped price does not dominate it."""
    price_sheets = parse_csv_lines(
        split_upload_lines(read_table(spark, data_dir, "uploaded_files")),
        PRICE_SHEET_SCHEMA,
    )
    return sellers_against_shop(price_sheets, read_listings(spark, data_dir))


SELLER_PRICE_COMPARISON_SQL = f"""
    SELECT seller, date_trunc('month', valid_from)::DATE AS offer_month, count(*) AS offers,
           count(daily_price) AS compared, count(*) FILTER (price::DOUBLE < daily_price) AS cheaper,
           geomean(price::DOUBLE / daily_price) AS price_ratio
    FROM (SELECT * FROM ({UPLOADS_TO_BRONZE_SQL}) JOIN uploaded_files USING (upload_id)
          WHERE price > 0 AND valid_from IS NOT NULL) AS offer
    ASOF LEFT JOIN {duckdb_sql.DAILY_PRICES} AS shop ON offer.product_id = shop.product_id AND valid_from >= crawl_date
    GROUP BY ALL
"""
