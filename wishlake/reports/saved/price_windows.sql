-- Each product's daily price with the previous one, the mean of seven calendar days, the low so far and its rank.
WITH daily AS (
    SELECT product_id, to_date(reference_date) AS crawl_date, min(price) AS daily_price
    FROM silver_listings
    WHERE product_id IS NOT NULL AND price > 0 AND price < double('inf') AND reference_date IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, crawl_date, daily_price,
       lag(daily_price) OVER by_date AS previous_price,
       avg(daily_price) OVER (PARTITION BY product_id ORDER BY crawl_date RANGE 6 PRECEDING) AS avg_7d,
       min(daily_price) OVER by_date AS running_low,
       rank() OVER (PARTITION BY product_id ORDER BY daily_price) AS price_rank
FROM daily
WINDOW by_date AS (PARTITION BY product_id ORDER BY crawl_date)
