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
sd AS (SELECT day, count(*) AS sessions, count(DISTINCT user_id) AS users FROM ms GROUP BY day),
od AS (
    SELECT CAST(created_at AS DATE) AS day, count(*) AS orders, sum(amount) AS revenue, count(amount) AS priced
    FROM o WHERE created_at IS NOT NULL GROUP BY 1
)
SELECT coalesce(sd.day, od.day) AS day, coalesce(sessions, 0) AS sessions, coalesce(users, 0) AS users,
       coalesce(orders, 0) AS orders, CAST(coalesce(revenue, 0) AS DECIMAL(22,2)) AS revenue,
       CASE WHEN coalesce(sessions, 0) > 0 THEN coalesce(orders, 0) / sessions END AS conversion_rate,
       CASE WHEN priced > 0 THEN CAST(revenue AS DOUBLE) / priced END AS avg_order_value
FROM sd FULL OUTER JOIN od ON sd.day = od.day
