-- Each product's opening, highest, lowest and closing price of each day. Among rows tied in time the lowest counts.
SELECT product_id, to_date(reference_date) AS crawl_date,
       min(struct(reference_date, price)).price AS open_price, max(price) AS high_price, min(price) AS low_price,
       -max(struct(reference_date, -price AS negated)).negated AS close_price, count(*) AS listings
FROM silver_listings
WHERE product_id IS NOT NULL AND price > 0 AND price < double('inf') AND reference_date IS NOT NULL
GROUP BY product_id, crawl_date
