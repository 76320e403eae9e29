WITH st AS (
    SELECT *, CASE WHEN product_Id IS NULL THEN 'null_key'
                   WHEN row_number() OVER (PARTITION BY product_Id, file_date ORDER BY created_at DESC NULLS LAST, product_name DESC NULLS LAST, list_price DESC NULLS LAST) = 1 THEN 'loaded'
                   ELSE 'superseded' END AS status
    FROM product_feed
),
hist AS (
    SELECT product_Id, file_date, created_at, product_name, list_price, 1 AS is_file FROM st WHERE status = 'loaded'
    UNION ALL
    SELECT product_Id, NULL, created_at, product_name, CAST(NULL AS DECIMAL(10,2)), 0 FROM product_dim
),
prev AS (
    SELECT *, lag(is_file) OVER w AS p_exists, lag(created_at) OVER w AS previous_created_at,
           lag(product_name) OVER w AS previous_name, lag(list_price) OVER w AS previous_price
    FROM hist WINDOW w AS (PARTITION BY product_Id ORDER BY is_file, file_date)
)
SELECT file_date, product_Id,
       CASE WHEN p_exists IS NULL THEN 'inserted'
            WHEN created_at IS NOT DISTINCT FROM previous_created_at AND product_name IS NOT DISTINCT FROM previous_name
                 AND list_price IS NOT DISTINCT FROM previous_price THEN 'unchanged'
            ELSE 'updated' END AS change,
       previous_created_at, created_at, previous_name, product_name, previous_price, list_price
FROM prev WHERE is_file = 1
