-- For each price watch, the days within its validity on which the product was in stock at or below the target.
-- A watch meets one row for each day, not every listing. The salt spreads a much-watched product over many tasks;
-- a product gets one for every thousand watches, so the days of all others are not copied.
WITH hot AS (
    SELECT product_id, ceil(count(*) / 1000) AS salts FROM bronze_price_watches GROUP BY product_id HAVING salts > 1
),
watches AS (
    SELECT *, pmod(xxhash64(watch_id), coalesce(salts, 1)) AS salt
    FROM bronze_price_watches LEFT JOIN hot USING (product_id)
),
best_of_day AS (
    SELECT product_id, to_date(reference_date) AS crawl_date, min(price) AS price
    FROM silver_listings
    WHERE is_available AND price > 0 AND price < double('inf') AND reference_date IS NOT NULL
    GROUP BY ALL
),
offers AS (
    SELECT * FROM best_of_day JOIN (SELECT DISTINCT product_id, salt FROM watches) USING (product_id)
)
SELECT watch_id, count(crawl_date) AS hit_days, min(crawl_date) AS first_hit, min(price) AS best_price
FROM watches
LEFT JOIN offers
    ON watches.product_id = offers.product_id AND watches.salt = offers.salt
    AND price <= target_price AND target_price < double('inf')
    AND crawl_date BETWEEN coalesce(valid_from, crawl_date) AND coalesce(valid_to, crawl_date)
GROUP BY watch_id
