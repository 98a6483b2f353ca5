-- Price and rating statistics of every product that is on at least two wish lists. A rating of -1 is unknown.
WITH listings AS (
    SELECT product_id, wishlist_id, if(price > 0 AND price < double('inf'), price, NULL) AS price,
           nullif(review_stars, -1.0D) AS rating
    FROM silver_listings
    WHERE product_id IS NOT NULL
)
SELECT product_id, count(DISTINCT wishlist_id) AS wishlist_count, count(*) AS listings,
       min(price) AS min_price, max(price) AS max_price, sum(price) AS sum_price, avg(price) AS avg_price,
       avg(rating) AS avg_rating
FROM listings
GROUP BY product_id
HAVING wishlist_count >= 2
