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
f AS (
    SELECT user_id, utm_source, utm_campaign FROM s
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) = 1
),
b AS (SELECT user_id, count(*) AS orders, sum(amount) AS revenue FROM o WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT utm_source, utm_campaign, count(*) AS users, count(b.orders) AS buyers,
       CAST(coalesce(sum(b.orders), 0) AS BIGINT) AS orders, CAST(coalesce(sum(b.revenue), 0) AS DECIMAL(22,2)) AS revenue
FROM f LEFT JOIN b USING (user_id) GROUP BY utm_source, utm_campaign
