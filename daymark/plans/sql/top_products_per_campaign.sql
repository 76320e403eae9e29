WITH s AS (
    SELECT * FROM session_feed
    WHERE website_session_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY website_session_id
        ORDER BY file_date DESC NULLS LAST, created_at DESC NULLS LAST,
                 utm_source ASC NULLS FIRST, utm_campaign ASC NULLS FIRST, utm_content ASC NULLS FIRST,
                 device_type ASC NULLS FIRST, http_referer ASC NULLS FIRST, user_id ASC NULLS FIRST,
                 is_repeat_session ASC NULLS FIRST) = 1
),
o AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY file_date DESC NULLS LAST, created_at DESC NULLS LAST,
                 website_session_id ASC NULLS FIRST, user_id ASC NULLS FIRST,
                 product_Id ASC NULLS FIRST, amount ASC NULLS FIRST) = 1
),
ms AS (
    SELECT *, CAST(created_at AS DATE) AS day FROM s WHERE created_at IS NOT NULL
),
co AS (
    SELECT o.*, ms.created_at AS session_created_at, ms.day, ms.utm_source, ms.utm_campaign
    FROM o JOIN ms USING (website_session_id)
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
    SELECT utm_source, utm_campaign, product_Id, count(*) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS revenue
    FROM co GROUP BY 1, 2, 3
),
r AS (
    SELECT *, CAST(rank() OVER (PARTITION BY utm_source, utm_campaign ORDER BY revenue DESC) AS INTEGER) AS rank FROM per
)
SELECT r.utm_source, r.utm_campaign, r.product_Id, dim.product_name, r.orders, r.revenue, r.rank
FROM r LEFT JOIN dim USING (product_Id) WHERE r.rank <= 5
