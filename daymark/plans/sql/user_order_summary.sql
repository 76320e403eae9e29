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
su AS (SELECT user_id, count(*) AS sessions, min(created_at) AS first_session_at FROM s WHERE user_id IS NOT NULL GROUP BY user_id),
ou AS (SELECT user_id, count(*) AS orders, sum(amount) AS revenue, min(created_at) AS first_order_at,
              max(created_at) AS last_order_at FROM o WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(su.user_id, ou.user_id) AS user_id, coalesce(sessions, 0) AS sessions, first_session_at,
       coalesce(orders, 0) AS orders, CAST(coalesce(revenue, 0) AS DECIMAL(22,2)) AS revenue, first_order_at, last_order_at
FROM su FULL OUTER JOIN ou ON su.user_id = ou.user_id
