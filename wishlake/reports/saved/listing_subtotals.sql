-- Listings by category, availability and delivery fee, with every subtotal. total_level adds 4, 2 and 1 for each of
-- the three that is totalled over. The cube copies its input eight times, so it is given counts for each product.
WITH products AS (
    SELECT category, is_available, has_delivery_tax, product_id, count(*) AS listings,
           count(price) FILTER (WHERE price > 0 AND price < double('inf')) AS priced,
           sum(price) FILTER (WHERE price > 0 AND price < double('inf')) AS price_sum
    FROM silver_listings
    GROUP BY ALL
)
SELECT int(grouping_id()) AS total_level, category, is_available, has_delivery_tax, sum(listings) AS listings,
       count(DISTINCT product_id) AS products, try_divide(sum(price_sum), sum(priced)) AS avg_price
FROM products
GROUP BY CUBE (category, is_available, has_delivery_tax)
