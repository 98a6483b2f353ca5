-- Demand and prices by the list owner's state and the catalogue category, for products whose is_active is :active.
-- Listings are reduced to one row for each wish-list entry before they meet the other tables.
WITH entries AS (
    SELECT wishlist_id, product_id, count(*) AS listings,
           count(price) FILTER (WHERE price > 0 AND price < double('inf')) AS priced,
           sum(price) FILTER (WHERE price > 0 AND price < double('inf')) AS price_sum
    FROM bronze_listings
    GROUP BY wishlist_id, product_id
),
demand AS (
    SELECT state_code, category_id, sum(listings) AS listings, count(DISTINCT wishlist_id) AS wishlist_count,
           try_divide(sum(price_sum), sum(priced)) AS avg_price
    FROM entries
    JOIN bronze_products USING (product_id)
    JOIN bronze_wishlists USING (wishlist_id)
    WHERE is_active = :active
    GROUP BY state_code, category_id
)
SELECT state_code, category_id, category_name, listings, wishlist_count, avg_price
FROM demand
LEFT JOIN bronze_categories USING (category_id)
