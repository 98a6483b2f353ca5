"""SQL reports over named lake tables. The queries are stored in ``saved/`` and can be run from any SQL client."""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib.resources import files
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wishlake import duckdb_sql
from wishlake.datasets import create_lake_from_folder
from wishlake.lake import BRONZE, SILVER, Lake
from wishlake.plans.silver import LISTINGS, clean_listings
from wishlake.plans.stored_results import store_result

_SAVED_QUERY_DIR = files(__package__) / "saved"


def list_saved_queries() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SAVED_QUERY_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def read_saved_query(name: str) -> str:
    return (_SAVED_QUERY_DIR / f"{name}.sql").read_text(encoding="utf-8")


def run_saved_query(
    lake: Lake, name: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    query = read_saved_query(name)
    return lake.sql(query, args, build_fallback_silver_views(lake, query))


def build_fallback_silver_views(lake: Lake, query: str) -> dict[str, DataFrame]:
    """Build a ``silver_listings`` view from cleaned bronze data if the query uses it and silver is unpublished."""
    if (
        not re.search(r"(?i)\bsilver_listings\b", query)
        or lake.table(SILVER, LISTINGS).exists()
    ):
        return {}
    return {"silver_listings": clean_listings(lake.table(BRONZE, LISTINGS).read())}


def sql_star_join(spark: SparkSession, data_dir: str, active: bool = True) -> DataFrame:
    """Aggregate demand and prices by the wish-list owner's state and catalogue category."""
    lake = create_lake_from_folder(
        spark, data_dir, "bronze_listings", "products", "wishlists", "categories"
    )
    return run_saved_query(lake, "demand_by_state", {"active": active})


def sql_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as present in the catalogue only, the crawl only, or both."""
    return run_saved_query(
        create_lake_from_folder(spark, data_dir, "bronze_listings", "products"),
        "catalogue_coverage",
    )


def sql_semi_anti_join(
    spark: SparkSession, data_dir: str, since: str = "2019-02-01 00:00:00"
) -> DataFrame:
    """Return price watches on open wish lists whose product has no in-stock listing at or after ``since``."""
    lake = create_lake_from_folder(
        spark, data_dir, "bronze_listings", "price_watches", "wishlists"
    )
    return run_saved_query(lake, "stale_watches", {"since": since})


def sql_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which each price watch's product was in stock at or below the target price."""
    return run_saved_query(
        create_lake_from_folder(spark, data_dir, "bronze_listings", "price_watches"),
        "watch_hits",
    )


def sql_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and rating statistics for each product on at least two wish lists."""
    return run_saved_query(
        create_lake_from_folder(spark, data_dir, "bronze_listings"),
        "product_statistics",
    )


def sql_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listings by category, availability and delivery fee, with all subtotals and the grand total."""
    return run_saved_query(
        create_lake_from_folder(spark, data_dir, "bronze_listings"), "listing_subtotals"
    )


def sql_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily price with its previous price, 7-day moving average, running minimum and rank."""
    return run_saved_query(
        create_lake_from_folder(spark, data_dir, "bronze_listings"), "price_windows"
    )


def sql_top_k(spark: SparkSession, data_dir: str, places: int = 100) -> DataFrame:
    """Return the top products by the number of wish lists on which they appeared out of stock."""
    return run_saved_query(
        create_lake_from_folder(spark, data_dir, "bronze_listings"),
        "most_missed_products",
        {"places": places},
    )


def sql_top_per_group(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the top products by wish-list count for each category and month."""
    return run_saved_query(
        create_lake_from_folder(spark, data_dir, "bronze_listings"),
        "monthly_favourites",
        {"places": places},
    )


def sql_set_ops(
    spark: SparkSession, data_dir: str, cutoff: str = "2019-01-01 00:00:00"
) -> DataFrame:
    """Return the union, intersection and differences of the wish-list entries before and after ``cutoff``."""
    return run_saved_query(
        create_lake_from_folder(spark, data_dir, "bronze_listings"),
        "entry_turnover",
        {"cutoff": cutoff},
    )


def create_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's daily open, high, low and close (OHLC) prices to a table and return its contents."""
    lake = create_lake_from_folder(spark, data_dir, "bronze_listings")
    query = read_saved_query("daily_candles")
    return store_result(
        lake, "daily_candles", query, datasets=build_fallback_silver_views(lake, query)
    )


SQL_STAR_JOIN_SQL = f"""
    SELECT state_code, category_id, category_name, count(*) AS listings,
           count(DISTINCT wishlist_id) AS wishlist_count, avg(usable_price) AS avg_price
    FROM {duckdb_sql.LISTINGS}
    JOIN products USING (product_id) JOIN wishlists USING (wishlist_id) LEFT JOIN categories USING (category_id)
    WHERE is_active
    GROUP BY ALL
"""

SQL_OUTER_JOIN_SQL = """
    SELECT product_id,
           CASE WHEN count(_id) = 0 THEN 'catalog_only' WHEN count(updated_at) = 0 THEN 'crawl_only' ELSE 'both' END
               AS coverage,
           publisher, list_price, count(_id) AS listings, max(_airbyte_emitted_at) AS last_emitted_at
    FROM products FULL JOIN bronze_listings USING (product_id)
    WHERE product_id IS NOT NULL
    GROUP BY product_id, publisher, list_price
"""

SQL_SEMI_ANTI_JOIN_SQL = """
    SELECT watch_id, wishlist_id, product_id
    FROM price_watches AS watch
    WHERE wishlist_id IN (SELECT wishlist_id FROM wishlists WHERE closed_at IS NULL)
      AND NOT EXISTS (SELECT 1 FROM bronze_listings
                      WHERE product_id = watch.product_id AND availability IS NULL
                        AND _airbyte_emitted_at >= TIMESTAMP '2019-02-01')
"""

SQL_RANGE_JOIN_SQL = f"""
    SELECT watch_id, count(DISTINCT crawl_date) AS hit_days, min(crawl_date) AS first_hit, min(price) AS best_price
    FROM price_watches AS watch
    LEFT JOIN (SELECT * FROM {duckdb_sql.LISTINGS} WHERE availability IS NULL AND crawl_date IS NOT NULL) AS listing
        ON watch.product_id = listing.product_id AND isfinite(target_price) AND usable_price <= target_price
        AND (valid_from IS NULL OR valid_from <= crawl_date) AND (valid_to IS NULL OR crawl_date <= valid_to)
    GROUP BY watch_id
"""

SQL_AGGREGATES_SQL = f"""
    SELECT product_id, count(DISTINCT wishlist_id) AS wishlist_count, count(*) AS listings,
           min(usable_price) AS min_price, max(usable_price) AS max_price, sum(usable_price) AS sum_price,
           avg(usable_price) AS avg_price, avg(rating) AS avg_rating
    FROM {duckdb_sql.LISTINGS}
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING wishlist_count >= 2
"""

SQL_SUBTOTALS_SQL = f"""
    SELECT grouping(category, is_available, has_delivery_tax)::INTEGER AS total_level,
           category, is_available, has_delivery_tax,
           count(*) AS listings, count(DISTINCT product_id) AS products, avg(usable_price) AS avg_price
    FROM (SELECT *, availability IS NULL AS is_available, delivery_price IS NOT NULL AS has_delivery_tax
          FROM {duckdb_sql.LISTINGS})
    GROUP BY CUBE (category, is_available, has_delivery_tax)
    HAVING count(*) > 0
"""

SQL_WINDOWS_SQL = f"""
    SELECT *, lag(daily_price) OVER by_date AS previous_price,
           avg(daily_price) OVER (by_date RANGE INTERVAL 6 DAYS PRECEDING) AS avg_7d,
           min(daily_price) OVER by_date AS running_low,
           rank() OVER (PARTITION BY product_id ORDER BY daily_price)::INTEGER AS price_rank
    FROM {duckdb_sql.DAILY_PRICES}
    WINDOW by_date AS (PARTITION BY product_id ORDER BY crawl_date)
"""

SQL_TOP_K_SQL = """
    SELECT row_number() OVER (ORDER BY count(DISTINCT wishlist_id) DESC, count(*) DESC, product_id)::INTEGER AS place,
           product_id, count(DISTINCT wishlist_id) AS wishlist_count, count(*) AS listings
    FROM bronze_listings
    WHERE availability IS NOT NULL AND product_id IS NOT NULL AND wishlist_id IS NOT NULL
    GROUP BY product_id
    QUALIFY place <= 100
"""

SQL_TOP_PER_GROUP_SQL = f"""
    SELECT crawl_month, category,
           row_number() OVER (PARTITION BY crawl_month, category ORDER BY count(*) DESC, product_id)::INTEGER AS place,
           product_id, count(*) AS wishlist_count
    FROM (SELECT DISTINCT date_trunc('month', crawl_date)::DATE AS crawl_month, category, product_id, wishlist_id
          FROM {duckdb_sql.LISTINGS})
    WHERE crawl_month IS NOT NULL AND product_id IS NOT NULL AND wishlist_id IS NOT NULL
    GROUP BY crawl_month, category, product_id
    QUALIFY place <= 5
"""

SQL_SET_OPS_SQL = """
    WITH a AS (SELECT wishlist_id, product_id FROM bronze_listings WHERE _airbyte_emitted_at < TIMESTAMP '2019-01-01'),
    b AS (SELECT wishlist_id, product_id FROM bronze_listings WHERE _airbyte_emitted_at >= TIMESTAMP '2019-01-01')
    SELECT *, count(*) AS copies
    FROM (SELECT 'union' AS set_name, * FROM (FROM a UNION FROM b)
          UNION ALL SELECT 'intersect', * FROM (FROM a INTERSECT FROM b)
          UNION ALL SELECT 'a_except_b', * FROM (FROM a EXCEPT FROM b)
          UNION ALL SELECT 'b_except_a', * FROM (FROM b EXCEPT FROM a)
          UNION ALL SELECT 'a_except_all_b', * FROM (FROM a EXCEPT ALL FROM b))
    GROUP BY ALL
"""

CREATE_TABLE_AS_SQL = f"""
    SELECT product_id, crawl_date, first(price ORDER BY crawl_time, price) AS open_price, max(price) AS high_price,
           min(price) AS low_price, first(price ORDER BY crawl_time DESC, price) AS close_price, count(*) AS listings
    FROM {duckdb_sql.LISTINGS}
    WHERE product_id IS NOT NULL AND crawl_time IS NOT NULL AND usable_price IS NOT NULL
    GROUP BY product_id, crawl_date
"""
