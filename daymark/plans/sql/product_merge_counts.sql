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
    SELECT *, lag(is_file) OVER w AS p_exists, lag(created_at) OVER w AS p_created, lag(product_name) OVER w AS p_name,
           lag(list_price) OVER w AS p_price
    FROM hist WINDOW w AS (PARTITION BY product_Id ORDER BY is_file, file_date)
),
k AS (
    SELECT file_date,
           CASE WHEN p_exists IS NULL THEN 'inserted'
                WHEN created_at IS NOT DISTINCT FROM p_created AND product_name IS NOT DISTINCT FROM p_name
                     AND list_price IS NOT DISTINCT FROM p_price THEN 'unchanged'
                ELSE 'updated' END AS kind
    FROM prev WHERE is_file = 1
),
c AS (
    SELECT file_date, CAST(sum(CASE WHEN kind = 'inserted' THEN 1 ELSE 0 END) AS BIGINT) AS inserted,
           CAST(sum(CASE WHEN kind = 'updated' THEN 1 ELSE 0 END) AS BIGINT) AS updated,
           CAST(sum(CASE WHEN kind = 'unchanged' THEN 1 ELSE 0 END) AS BIGINT) AS unchanged
    FROM k GROUP BY file_date
),
p AS (
    SELECT file_date, count(*) AS rows, CAST(sum(CASE WHEN status = 'null_key' THEN 1 ELSE 0 END) AS BIGINT) AS rejected,
           CAST(sum(CASE WHEN status = 'superseded' THEN 1 ELSE 0 END) AS BIGINT) AS superseded
    FROM st GROUP BY file_date
)
SELECT p.file_date, p.rows, p.rejected, p.superseded, coalesce(c.inserted, 0) AS inserted,
       coalesce(c.updated, 0) AS updated, coalesce(c.unchanged, 0) AS unchanged
FROM p LEFT JOIN c USING (file_date)
