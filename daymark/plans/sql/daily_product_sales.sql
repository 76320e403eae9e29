WITH o AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY file_date DESC NULLS LAST, created_at DESC NULLS LAST,
                 website_session_id ASC NULLS FIRST, user_id ASC NULLS FIRST,
                 product_Id ASC NULLS FIRST, amount ASC NULLS FIRST) = 1
),
pv AS (
    SELECT * FROM product_feed
    WHERE product_Id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_Id
        ORDER BY file_date DESC NULLS LAST, created_at DESC NULLS LAST, product_name DESC NULLS LAST, list_price DESC NULLS LAST) = 1
),
dim AS (
    SELECT product_Id, created_at, product_name FROM product_dim
    WHERE product_Id NOT IN (SELECT product_Id FROM pv)
    UNION ALL
    SELECT product_Id, created_at, product_name FROM pv
),
per AS (
    SELECT CAST(created_at AS DATE) AS day, product_Id, count(*) AS orders, sum(amount) AS revenue,
           count(DISTINCT website_session_id) AS sessions, avg(CAST(amount AS DOUBLE)) AS avg_amount
    FROM o GROUP BY 1, 2
)
SELECT per.day, per.product_Id, dim.product_name, per.orders, CAST(coalesce(per.revenue, 0) AS DECIMAL(22,2)) AS revenue, per.sessions, per.avg_amount
FROM per LEFT JOIN dim USING (product_Id)
