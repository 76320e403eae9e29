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
)
SELECT o.order_id, o.created_at, CAST(o.created_at AS DATE) AS order_day, o.amount, o.product_Id, dim.product_name,
       o.website_session_id, s.created_at AS session_created_at, s.utm_source, s.utm_campaign, s.utm_content,
       s.device_type, s.is_repeat_session
FROM o LEFT JOIN s ON o.website_session_id = s.website_session_id
LEFT JOIN dim ON o.product_Id = dim.product_Id
