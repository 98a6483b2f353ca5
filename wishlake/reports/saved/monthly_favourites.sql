-- The :places most wished products of each category in each month. Spark applies the limit within each task before
-- it brings a category together, so a large category is never sorted whole in one place.
WITH wished AS (
    SELECT trunc(to_date(reference_date), 'month') AS crawl_month, category, product_id,
           count(DISTINCT wishlist_id) AS wishlist_count
    FROM silver_listings
    WHERE product_id IS NOT NULL AND wishlist_id IS NOT NULL AND reference_date IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY crawl_month, category ORDER BY wishlist_count DESC, product_id) AS place
    FROM wished
)
SELECT crawl_month, category, place, product_id, wishlist_count
FROM ranked
WHERE place <= :places
