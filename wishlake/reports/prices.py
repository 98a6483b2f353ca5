"""Price reports: catalogue comparison, daily changes, category price indices and one-week forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    exp,
    isnull,
    lag,
    ln,
    regr_slope,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from wishlake import duckdb_sql
from wishlake.datasets import read_table
from wishlake.functions.times import period_start
from wishlake.functions.values import usable_amount, value_unless
from wishlake.operators.asof import asof_join
from wishlake.plans.catalogue import build_product_states
from wishlake.reports.facts import (
    filter_crawled_listings,
    daily_prices,
    priced,
    read_listings,
)
from wishlake.sources.bronze import DELIVERY_ID, EMITTED_AT


def compare_with_catalogue(
    listings: DataFrame, products: DataFrame, feed: DataFrame
) -> DataFrame:
    """Compare each delivered record's price with the catalogue list price as of its load time."""
    deliveries = listings.select(DELIVERY_ID, "product_id", "price", EMITTED_AT)
    list_prices = build_product_states(products, feed).select(
        "product_id",
        value_unless(isnull("change_id"), "updated_at").alias("since"),
        "change_id",
        value_unless("is_deleted", "list_price").alias("list_price"),
    )
    joined = asof_join(
        deliveries, list_prices, "product_id", EMITTED_AT, "since", "change_id"
    )
    price_ratio = usable_amount("price") / usable_amount("list_price")
    # Deduplicate deliveries after the join, when the rows are already partitioned by product.
    return joined.drop(EMITTED_AT).distinct().withColumn("price_ratio", price_ratio)


def price_changes(listings: DataFrame) -> DataFrame:
    """Return each change in a product's daily price, with the number of days the previous price was in effect."""
    product_window = Window.partitionBy("product_id").orderBy("crawl_date")
    price_history = daily_prices(listings).withColumns(
        {
            "old_price": lag("price").over(product_window),
            "earlier_low": F.min("price").over(
                product_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "first_date": F.min("crawl_date").over(product_window),
        }
    )
    old_price_start = coalesce(lag("crawl_date").over(product_window), "first_date")
    return price_history.where("price <> old_price").select(
        "product_id",
        "crawl_date",
        "old_price",
        col("price").alias("new_price"),
        try_divide("price", "old_price").alias("price_ratio"),
        datediff("crawl_date", old_price_start).alias("days_held"),
        (col("price") < col("earlier_low")).alias("is_record_low"),
    )


def chained_price_index(listings: DataFrame) -> DataFrame:
    """Compute a weekly chained Jevons index per category, using only products priced in both consecutive weeks."""
    week_start = period_start("crawl_time", "week").alias("week_start")
    grouped = filter_crawled_listings(priced(listings), "product_id").groupBy(
        "category", "product_id", week_start
    )
    weekly_prices = grouped.agg(F.min("price").alias("price"))

    product_window = Window.partitionBy("category", "product_id").orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(product_window)) == 7
    log_changes = weekly_prices.withColumn(
        "move",
        when(is_consecutive, ln("price") - ln(lag("price").over(product_window))),
    )
    category_changes = log_changes.groupBy("category", "week_start").agg(
        count("move").alias("matched_products"), zeroifnull(avg("move")).alias("move")
    )
    cumulative_log_change = F.sum("move").over(
        Window.partitionBy("category").orderBy("week_start")
    )
    return category_changes.withColumns(
        {"weekly_ratio": exp("move"), "price_index": 100 * exp(cumulative_log_change)}
    ).drop("move")


def forecast_prices(
    listings: DataFrame, days_ahead: int = 7, min_days: int = 5
) -> DataFrame:
    """Fit a linear regression to each product's daily prices and extrapolate ``days_ahead`` past the latest one."""
    epoch_day = unix_date("crawl_date")
    forecasts = (
        daily_prices(listings)
        .groupBy("product_id")
        .agg(
            count("*").alias("days_used"),
            avg("price").alias("mean_price"),
            date_add(F.max("crawl_date"), days_ahead).alias("forecast_date"),
            (
                avg("price")
                + regr_slope("price", epoch_day)
                * (F.max(epoch_day) + days_ahead - avg(epoch_day))
            ).alias("forecast_price"),
        )
    )
    return forecasts.where(col("days_used") >= min_days)


def price_vs_catalog_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each crawled price with the list price as of its load time."""
    products, feed = (
        read_table(spark, data_dir, name) for name in ("products", "product_changes")
    )
    return compare_with_catalogue(read_listings(spark, data_dir), products, feed)


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in each product's daily price and flag record lows."""
    return price_changes(read_listings(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly price index per category, controlling for changes in product mix."""
    return chained_price_index(read_listings(spark, data_dir))


def price_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's price one week ahead from its linear trend."""
    return forecast_prices(read_listings(spark, data_dir))


PRICE_VS_CATALOG_ASOF_SQL = f"""
    WITH matched AS (
        SELECT _airbyte_ab_id, listing.product_id, price,
               CASE WHEN change_id IS NULL THEN products.list_price
                    WHEN change_type <> 'delete' THEN change.list_price END AS list_price
        FROM bronze_listings AS listing
        LEFT JOIN products USING (product_id)
        LEFT JOIN product_changes AS change
            ON change.product_id = listing.product_id AND changed_at <= _airbyte_emitted_at
        QUALIFY row_number() OVER (PARTITION BY _airbyte_ab_id ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT *, {duckdb_sql.usable_amount_sql("price")} / {duckdb_sql.usable_amount_sql("list_price::DOUBLE")} AS price_ratio FROM matched
"""

PRICE_CHANGE_EVENTS_SQL = f"""
    WITH new_prices AS (
        SELECT *, lag(daily_price) OVER by_date AS old_price,
               min(daily_price) OVER (by_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_low
        FROM {duckdb_sql.DAILY_PRICES}
        WINDOW by_date AS (PARTITION BY product_id ORDER BY crawl_date)
        QUALIFY old_price IS DISTINCT FROM daily_price)
    SELECT product_id, crawl_date, old_price, daily_price AS new_price, daily_price / old_price AS price_ratio,
           (crawl_date - lag(crawl_date) OVER (PARTITION BY product_id ORDER BY crawl_date))::INTEGER AS days_held,
           daily_price < earlier_low AS is_record_low
    FROM new_prices
    QUALIFY days_held IS NOT NULL
"""

CATEGORY_PRICE_INDEX_SQL = f"""
    WITH weekly AS (
        SELECT category, product_id, date_trunc('week', crawl_date)::DATE AS week_start, min(price) AS price
        FROM {duckdb_sql.LISTINGS}
        WHERE crawl_date IS NOT NULL AND product_id IS NOT NULL AND usable_price IS NOT NULL GROUP BY ALL),
    ratios AS (
        SELECT now.category, now.week_start, count(ago.price) AS matched_products,
               coalesce(geomean(now.price / ago.price), 1) AS weekly_ratio
        FROM weekly AS now
        LEFT JOIN weekly AS ago ON ago.category IS NOT DISTINCT FROM now.category AND ago.product_id = now.product_id
                               AND ago.week_start = now.week_start - 7
        GROUP BY ALL)
    SELECT *, 100 * product(weekly_ratio) OVER (PARTITION BY category ORDER BY week_start) AS price_index FROM ratios
"""

PRICE_TREND_FORECAST_SQL = f"""
    SELECT product_id, count(*) AS days_used, avg(daily_price) AS mean_price, forecast_date,
           regr_intercept(daily_price, crawl_date - forecast_date) AS forecast_price
    FROM (SELECT *, max(crawl_date) OVER (PARTITION BY product_id) + 7 AS forecast_date FROM {duckdb_sql.DAILY_PRICES})
    GROUP BY product_id, forecast_date
    HAVING count(*) >= 5
"""
