WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY product_Id, file_date ORDER BY created_at DESC NULLS LAST, product_name DESC NULLS LAST, list_price DESC NULLS LAST) AS rn
    FROM product_feed
)
SELECT product_Id, created_at, product_name, list_price, file_date,
       CASE WHEN product_Id IS NULL THEN 'null_key' WHEN rn = 1 THEN 'loaded' ELSE 'superseded' END AS status,
       CASE WHEN product_Id IS NULL THEN 'null_key' WHEN rn = 1 THEN NULL ELSE 'superseded' END AS reason
FROM r
