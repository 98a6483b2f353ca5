"""Wish-list reports: basket cost, cohort retention and product co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnull,
    least,
    month,
    struct,
    trunc,
    when,
    year,
    zeroifnull,
)

from wishlake import duckdb_sql
from wishlake.datasets import read_table
from wishlake.functions.cleaners import clean_long_date, clean_timestamp
from wishlake.functions.times import period_start
from wishlake.functions.values import usable_amount
from wishlake.operators.columns import with_column_once
from wishlake.operators.merge import latest_per_key
from wishlake.operators.pairs import count_cooccurring_pairs
from wishlake.reports.facts import filter_crawled_listings, read_listings
from wishlake.scratch import stash
from wishlake.sources.bronze import DELIVERY_ID, EMITTED_AT

_ENTRY_KEYS = ["wishlist_id", "product_id"]
_HAS_ENTRY_KEYS = "wishlist_id IS NOT NULL AND product_id IS NOT NULL"


def basket_costs(wishlists: DataFrame, listings: DataFrame) -> DataFrame:
    """Sum the latest entry costs per wish list, using the lower of the shop price plus delivery and seller price."""
    price_with_delivery = usable_amount("price") + zeroifnull(
        usable_amount("delivery_price")
    )
    cost = least(
        when(isnull("availability"), price_with_delivery),
        usable_amount("sellers_price"),
    )
    order_columns = ["crawl_time", EMITTED_AT, DELIVERY_ID]
    offers = filter_crawled_listings(listings, *_ENTRY_KEYS).select(
        *_ENTRY_KEYS, *order_columns, cost.alias("cost")
    )
    baskets = (
        latest_per_key(offers, _ENTRY_KEYS, order_columns)
        .groupBy("wishlist_id")
        .agg(
            count("*").alias("entries"),
            count("cost").alias("buyable"),
            F.sum("cost").alias("total_cost"),
        )
    )
    wishlist_costs = (
        wishlists.select("wishlist_id", "budget")
        .join(baskets, "wishlist_id", "left")
        .fillna(0)
    )
    return wishlist_costs.withColumn(
        "budget_share", col("total_cost") / usable_amount("budget")
    ).drop("budget")


def entry_cohorts(listings: DataFrame) -> DataFrame:
    """Group entries into cohorts by month added and count those crawled in that month and each later month."""
    crawl_month = period_start(clean_timestamp("createdat"), "month")
    dates = struct(
        clean_long_date("added_date").alias("added"), crawl_month.alias("month")
    )
    entries = (
        with_column_once(listings.where(_HAS_ENTRY_KEYS), "dates", dates)
        .groupBy(*_ENTRY_KEYS)
        .agg(
            trunc(F.min("dates.added"), "month").alias("cohort_month"),
            collect_set("dates.month").alias("months"),
        )
    )
    # Count each entry once more under a null month to compute the cohort size in the same pass.
    entry_months = entries.select(
        "cohort_month", explode(array_append("months", None)).alias("month")
    )
    age_months = _month_index("month") - _month_index("cohort_month")
    cohort_counts = entry_months.groupBy(
        "cohort_month", age_months.alias("age_months")
    ).agg(count("*").alias("entries"))
    cohorts = cohort_counts.withColumn(
        "cohort_size", F.max("entries").over(Window.partitionBy("cohort_month"))
    )
    return cohorts.where("age_months >= 0").withColumn(
        "seen_share", col("entries") / col("cohort_size")
    )


def wished_together(listings: DataFrame) -> DataFrame:
    """Return product pairs that co-occur on at least two wish lists; ``lift`` is observed over expected frequency."""
    entries = stash(
        listings.where(_HAS_ENTRY_KEYS).select(*_ENTRY_KEYS).distinct(), "entries"
    )
    wishlist_count = entries.agg(count_distinct("wishlist_id").cast("double")).scalar()
    pair_counts = count_cooccurring_pairs(entries, "wishlist_id", "product_id")
    product_pairs = pair_counts.toDF(
        "product_a", "product_b", "shared_lists", "lists_a", "lists_b"
    )
    return product_pairs.withColumn(
        "lift", col("shared_lists") * wishlist_count / col("lists_a") / col("lists_b")
    )


def _month_index(column: str) -> Column:
    return 12 * year(column) + month(column)


def wishlist_basket_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each wish list's total cost at the latest prices and the share of its budget that this represents."""
    return basket_costs(
        read_table(spark, data_dir, "wishlists"), read_listings(spark, data_dir)
    )


def wishlist_age_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cohort retention for wish-list entries by the month in which they were added."""
    return entry_cohorts(read_listings(spark, data_dir))


def co_listed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product pairs that co-occur on wish lists."""
    return wished_together(read_listings(spark, data_dir))


WISHLIST_BASKET_COST_SQL = f"""
    WITH latest AS (
        SELECT wishlist_id, product_id,
               least(if(availability IS NULL, usable_price + coalesce({duckdb_sql.usable_amount_sql("delivery_price")}, 0), NULL),
                     {duckdb_sql.usable_amount_sql("sellers_price")}) AS cost
        FROM {duckdb_sql.LISTINGS}
        WHERE product_id IS NOT NULL AND crawl_time IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY wishlist_id, product_id
                                       ORDER BY crawl_time DESC, _airbyte_emitted_at DESC, _airbyte_ab_id DESC))
    SELECT wishlist_id, count(product_id) AS entries, count(cost) AS buyable, coalesce(sum(cost), 0) AS total_cost,
           if(budget > 0, total_cost / budget, NULL) AS budget_share
    FROM wishlists LEFT JOIN latest USING (wishlist_id)
    GROUP BY wishlist_id, budget
"""

WISHLIST_AGE_COHORTS_SQL = f"""
    WITH seen AS (
        SELECT (wishlist_id, product_id) AS entry, crawl_date,
               date_trunc('month', min({duckdb_sql.long_date_sql("added_date")})
                                   OVER (PARTITION BY wishlist_id, product_id))::DATE AS cohort_month
        FROM {duckdb_sql.LISTINGS} WHERE wishlist_id IS NOT NULL AND product_id IS NOT NULL),
    sizes AS (SELECT cohort_month, count(DISTINCT entry) AS cohort_size FROM seen GROUP BY cohort_month)
    SELECT cohort_month, datediff('month', cohort_month, crawl_date)::INTEGER AS age_months,
           count(DISTINCT entry) AS entries, cohort_size, entries / cohort_size AS seen_share
    FROM seen JOIN sizes USING (cohort_month)
    WHERE age_months >= 0
    GROUP BY cohort_month, age_months, cohort_size
"""

CO_LISTED_PRODUCTS_SQL = """
    WITH entries AS (
        SELECT wishlist_id, product_id, count(*) OVER (PARTITION BY product_id) AS lists
        FROM bronze_listings WHERE wishlist_id IS NOT NULL AND product_id IS NOT NULL GROUP BY wishlist_id, product_id)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_lists,
           a.lists AS lists_a, b.lists AS lists_b,
           count(*) * (SELECT count(DISTINCT wishlist_id) FROM entries) / (a.lists * b.lists) AS lift
    FROM entries AS a JOIN entries AS b ON a.wishlist_id = b.wishlist_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.lists, b.lists
    HAVING count(*) >= 2
"""
