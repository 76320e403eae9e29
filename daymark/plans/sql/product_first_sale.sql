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
sales AS (SELECT product_Id, min(created_at) AS first_order_at, count(*) AS orders, sum(amount) AS revenue FROM o GROUP BY 1)
SELECT dim.product_Id, dim.created_at, sales.first_order_at,
       CAST(CAST(sales.first_order_at AS DATE) - dim.created_at AS INTEGER) AS days_to_first_sale,
       coalesce(sales.orders, 0) AS orders, CAST(coalesce(sales.revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM dim LEFT JOIN sales USING (product_Id)
