"""Chart data and filter values for the listings dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, try_divide, when

from wishlake import duckdb_sql
from wishlake.functions.cleaners import clean_rating
from wishlake.functions.values import usable_amount
from wishlake.operators.charts import (
    Chart,
    box_plot_stats,
    chart_data,
    forward_fill,
    frequent_values,
    histogram,
    pivot_counts,
    with_lagged_values,
)
from wishlake.reports.facts import (
    filter_crawled_listings,
    daily_prices,
    priced,
    read_listings,
)

RATING_BANDS = ("unrated", "under_3", "from_3", "from_4", "from_4_5", "over_5")
FILTER_COLUMNS = ("category", "title", "availability")


def weekly_leaders(listings: DataFrame, series: int = 5) -> DataFrame:
    """Compute weekly in-stock listing metrics for the top categories, with each one's share of their weekly total."""
    chart = Chart(
        metrics={
            "listings": count("*"),
            "products": count_distinct("product_id"),
            "avg_price": avg(usable_amount("price")),
        },
        by=["category"],
        time="crawl_time",
        grain="week",
        time_label="week_start",
        where="category IS NOT NULL AND availability IS NULL",
        series_limit=series,
    )
    week_total = F.sum("listings").over(Window.partitionBy("week_start"))
    return chart_data(filter_crawled_listings(listings), chart).withColumn(
        "week_share", col("listings") / week_total
    )


def week_on_week(listings: DataFrame) -> DataFrame:
    """Compare each category's daily listing count and average price week over week, with a running listing total."""
    metrics = {"listings": count("*"), "avg_price": avg(usable_amount("price"))}
    daily_df = chart_data(
        filter_crawled_listings(listings), Chart(metrics, by=["category", "crawl_date"])
    )
    lag_df = with_lagged_values(
        daily_df,
        "category",
        "crawl_date",
        7,
        {name: f"{name}_week_ago" for name in metrics},
    )
    return lag_df.withColumns(
        {
            "price_ratio": try_divide("avg_price", "avg_price_week_ago"),
            "listings_to_date": F.sum("listings").over(
                Window.partitionBy("category").orderBy("crawl_date")
            ),
        }
    )


def rating_bands(listings: DataFrame) -> DataFrame:
    """Count listings per category, pivoted into one column for each of ``RATING_BANDS``."""
    rating = col("rating")
    band = (
        when(rating.isNull(), "unrated")
        .when(rating < 3, "under_3")
        .when(rating < 4, "from_3")
        .when(rating < 4.5, "from_4")
        .when(rating <= 5, "from_4_5")
        .otherwise("over_5")
    )
    ratings_df = listings.withColumn(
        "rating", clean_rating("review_stars", missing=None)
    )
    return pivot_counts(ratings_df, "category", band, RATING_BANDS, total="listings")


def price_histogram(listings: DataFrame) -> DataFrame:
    """Count each category's valid prices in bins of 50 BRL. The last bin covers 1,000 and above."""
    return histogram(
        priced(listings), "category", "price", width=50, bins=21, count="listings"
    )


def price_boxes(listings: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of valid prices per category."""
    return box_plot_stats(priced(listings), "category", "price", count="priced")


def price_lines(listings: DataFrame) -> DataFrame:
    """Return a daily price series per product, forward-filling days without a crawl."""
    prices_df = daily_prices(listings).withColumnsRenamed({"crawl_date": "price_date"})
    return forward_fill(prices_df, "product_id", "price_date")


def filter_lists(listings: DataFrame, length: int = 100) -> DataFrame:
    """Return the most frequent categories, titles and availability messages."""
    return frequent_values(listings, FILTER_COLUMNS, length, count="listings")


def chart_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly time series for the five largest categories."""
    return weekly_leaders(read_listings(spark, data_dir))


def chart_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week comparison of daily metrics."""
    return week_on_week(read_listings(spark, data_dir))


def chart_pivot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pivot table of listing counts by category and rating band."""
    return rating_bands(read_listings(spark, data_dir))


def chart_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price histogram for each category."""
    return price_histogram(read_listings(spark, data_dir))


def chart_box_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for each category's prices."""
    return price_boxes(read_listings(spark, data_dir))


def chart_resample_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward-filled daily price series for each product."""
    return price_lines(read_listings(spark, data_dir))


def dashboard_filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that populate the dashboard filters."""
    return filter_lists(read_listings(spark, data_dir))


CHART_TIME_SERIES_SQL = f"""
    WITH used AS (
        SELECT *, date_trunc('week', crawl_date)::DATE AS week_start FROM {duckdb_sql.LISTINGS}
        WHERE crawl_time IS NOT NULL AND category IS NOT NULL AND availability IS NULL)
    SELECT week_start, category, count(*) AS listings, count(DISTINCT product_id) AS products,
           avg(usable_price) AS avg_price, count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS week_share
    FROM used
    WHERE category IN (SELECT category FROM used GROUP BY category ORDER BY count(*) DESC, category LIMIT 5)
    GROUP BY week_start, category
"""

CHART_PERIOD_COMPARISON_SQL = f"""
    WITH days AS (
        SELECT category, crawl_date, count(*) AS listings, avg(usable_price) AS avg_price
        FROM {duckdb_sql.LISTINGS} WHERE crawl_date IS NOT NULL GROUP BY ALL)
    SELECT now.*, ago.listings AS listings_week_ago, ago.avg_price AS avg_price_week_ago,
           now.avg_price / ago.avg_price AS price_ratio,
           sum(now.listings) OVER (PARTITION BY now.category ORDER BY now.crawl_date)::BIGINT AS listings_to_date
    FROM days AS now
    LEFT JOIN days AS ago ON ago.category IS NOT DISTINCT FROM now.category AND ago.crawl_date = now.crawl_date - 7
"""

CHART_PIVOT_TABLE_SQL = f"""
    SELECT category, count(*) FILTER (rating IS NULL) AS unrated, count(*) FILTER (rating < 3) AS under_3,
           count(*) FILTER (rating >= 3 AND rating < 4) AS from_3,
           count(*) FILTER (rating >= 4 AND rating < 4.5) AS from_4,
           count(*) FILTER (rating BETWEEN 4.5 AND 5) AS from_4_5, count(*) FILTER (rating > 5) AS over_5,
           count(*) AS listings
    FROM {duckdb_sql.LISTINGS}
    GROUP BY category
"""

CHART_HISTOGRAM_SQL = f"""
    SELECT category, bin_no, bin_no * 50 AS bin_start,
           count(*) FILTER (price >= bin_no * 50 AND (bin_no = 20 OR price < bin_no * 50 + 50)) AS listings,
           count(*) FILTER (bin_no = 20 OR price < bin_no * 50 + 50) / count(*) AS cumulative_share
    FROM (SELECT category, price, unnest(range(21))::INTEGER AS bin_no
          FROM {duckdb_sql.LISTINGS} WHERE usable_price IS NOT NULL)
    GROUP BY category, bin_no
"""

CHART_BOX_PLOT_SQL = f"""
    WITH boxes AS (
        SELECT category, prices, len(prices) AS priced, prices[(priced + 3) // 4] AS q1,
               prices[(priced + 1) // 2] AS q2, prices[(3 * priced + 3) // 4] AS q3
        FROM (SELECT category, list(price ORDER BY price) AS prices
              FROM {duckdb_sql.LISTINGS} WHERE usable_price IS NOT NULL GROUP BY category))
    SELECT category, priced, q1, q2, q3, min(price) AS low_whisker, max(price) AS high_whisker,
           priced - count(*) AS outliers
    FROM (SELECT * EXCLUDE (prices), unnest(prices) AS price FROM boxes)
    WHERE price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
    GROUP BY category, priced, q1, q2, q3
"""

CHART_RESAMPLE_FILL_SQL = f"""
    WITH daily AS {duckdb_sql.DAILY_PRICES},
    calendar AS (
        SELECT product_id, unnest(generate_series(min(crawl_date), max(crawl_date), INTERVAL 1 DAY))::DATE AS price_date
        FROM daily GROUP BY product_id)
    SELECT calendar.*, daily_price AS price, (price_date - crawl_date)::INTEGER AS age_days
    FROM calendar ASOF JOIN daily ON calendar.product_id = daily.product_id AND price_date >= crawl_date
"""

DASHBOARD_FILTER_VALUES_SQL = """
    SELECT column_name,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, filter_value)::INTEGER AS place,
           filter_value, count(*) AS listings, count(*) OVER (PARTITION BY column_name) AS distinct_values
    FROM (SELECT 'category' AS column_name, category AS filter_value FROM bronze_listings
          UNION ALL SELECT 'title', title FROM bronze_listings
          UNION ALL SELECT 'availability', availability FROM bronze_listings)
    WHERE filter_value IS NOT NULL
    GROUP BY column_name, filter_value
    QUALIFY place <= 100
"""
