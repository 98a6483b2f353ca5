-- Wish-list entries loaded before :cutoff (A) and from then on (B): their union, intersection and differences.
-- UNION, INTERSECT and EXCEPT would each scan the table twice; two counts for each entry answer all five at once.
WITH counted AS (
    SELECT wishlist_id, product_id, count_if(_airbyte_emitted_at < CAST(:cutoff AS TIMESTAMP_NTZ)) AS a,
           count_if(_airbyte_emitted_at >= CAST(:cutoff AS TIMESTAMP_NTZ)) AS b
    FROM bronze_listings
    GROUP BY wishlist_id, product_id
)
SELECT set_name, wishlist_id, product_id, copies
FROM counted
LATERAL VIEW stack(
    5,
    'union', 1L,
    'intersect', bigint(a > 0 AND b > 0),
    'a_except_b', bigint(b = 0),
    'b_except_a', bigint(a = 0),
    'a_except_all_b', a - b
) AS set_name, copies
WHERE copies > 0
