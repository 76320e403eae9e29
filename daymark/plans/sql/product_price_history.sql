WITH stated AS (
    SELECT product_Id, file_date, max(list_price) AS list_price FROM price_feed
    WHERE product_Id IS NOT NULL AND list_price IS NOT NULL GROUP BY ALL
),
earlier AS (
    SELECT product_Id, file_date, max(list_price) AS list_price FROM product_feed f
    WHERE list_price IS NOT NULL AND product_Id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM stated WHERE stated.product_Id = f.product_Id AND stated.file_date <= f.file_date)
    GROUP BY ALL
),
both_feeds AS (SELECT * FROM stated UNION ALL SELECT * FROM earlier),
changed AS (
    SELECT * FROM both_feeds
    QUALIFY list_price IS DISTINCT FROM lag(list_price) OVER (PARTITION BY product_Id ORDER BY file_date)
),
history AS (
    SELECT CAST(product_Id AS BIGINT) AS product_Id, list_price, file_date AS valid_from,
           lead(file_date) OVER (PARTITION BY product_Id ORDER BY file_date) AS valid_to
    FROM changed
)
SELECT * FROM history
