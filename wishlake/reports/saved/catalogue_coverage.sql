-- Every product that the catalogue or the crawl knows, and which of them knows it.
WITH crawl AS (
    SELECT product_id, count(*) AS listings, max(_airbyte_emitted_at) AS last_emitted_at
    FROM bronze_listings
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT coalesce(product.product_id, crawl.product_id) AS product_id,
       CASE WHEN crawl.product_id IS NULL THEN 'catalog_only'
            WHEN product.product_id IS NULL THEN 'crawl_only'
            ELSE 'both' END AS coverage,
       publisher, list_price, coalesce(listings, 0) AS listings, last_emitted_at
FROM bronze_products AS product
FULL JOIN crawl ON product.product_id = crawl.product_id
