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
ot AS (
    SELECT website_session_id, count(*) AS orders, sum(amount) AS revenue
    FROM o WHERE website_session_id IS NOT NULL GROUP BY website_session_id
)
SELECT s.website_session_id, s.created_at, s.user_id, s.utm_source, s.utm_campaign, s.device_type,
       coalesce(ot.orders, 0) AS orders, CAST(coalesce(ot.revenue, 0) AS DECIMAL(22,2)) AS revenue, coalesce(ot.orders, 0) > 0 AS converted
FROM s LEFT JOIN ot USING (website_session_id)
