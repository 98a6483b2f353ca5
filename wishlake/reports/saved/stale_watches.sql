-- Price watches on open lists whose product has not been loaded as in stock at or after :since.
-- Adaptive execution splits a much-watched product only if both sides of the join are shuffled, hence the hint.
WITH in_stock AS (
    SELECT /*+ REBALANCE */ DISTINCT product_id
    FROM bronze_listings
    WHERE availability IS NULL AND _airbyte_emitted_at >= CAST(:since AS TIMESTAMP_NTZ)
),
open_lists AS (
    SELECT wishlist_id FROM bronze_wishlists WHERE closed_at IS NULL
)
SELECT watch_id, wishlist_id, product_id
FROM bronze_price_watches
LEFT SEMI JOIN open_lists USING (wishlist_id)
LEFT ANTI JOIN in_stock USING (product_id)
