-- The :places products that the most wish lists have found out of stock. Only they are brought together and numbered.
WITH leaders AS (
    SELECT product_id, count(DISTINCT wishlist_id) AS wishlist_count, count(*) AS listings
    FROM bronze_listings
    WHERE availability IS NOT NULL AND product_id IS NOT NULL AND wishlist_id IS NOT NULL
    GROUP BY product_id
    ORDER BY wishlist_count DESC, listings DESC, product_id
    LIMIT :places
)
SELECT row_number() OVER (ORDER BY wishlist_count DESC, listings DESC, product_id) AS place, *
FROM leaders
