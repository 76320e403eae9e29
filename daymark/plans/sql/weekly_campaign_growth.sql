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
ot AS (
    SELECT website_session_id, count(*) AS orders, sum(amount) AS revenue
    FROM o WHERE website_session_id IS NOT NULL GROUP BY website_session_id
),
a AS (
    SELECT ms.*, coalesce(ot.orders, 0) AS orders, coalesce(ot.revenue, 0) AS revenue,
           coalesce(ot.orders, 0) > 0 AS converted
    FROM ms LEFT JOIN ot USING (website_session_id)
),
w AS (
    SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, utm_source, utm_campaign,
           count(*) AS sessions, sum(revenue) AS revenue
    FROM a GROUP BY 1, 2, 3
)
SELECT cur.week_start, cur.utm_source, cur.utm_campaign, cur.sessions, CAST(coalesce(cur.revenue, 0) AS DECIMAL(22,2)) AS revenue,
       coalesce(prev.sessions, 0) AS prev_sessions, CAST(coalesce(prev.revenue, 0) AS DECIMAL(22,2)) AS prev_revenue,
       CASE WHEN coalesce(prev.sessions, 0) <> 0 THEN (cur.sessions - prev.sessions) / prev.sessions END AS sessions_change
FROM w cur LEFT JOIN w prev
  ON prev.week_start = cur.week_start - INTERVAL 7 DAY
 AND prev.utm_source IS NOT DISTINCT FROM cur.utm_source
 AND prev.utm_campaign IS NOT DISTINCT FROM cur.utm_campaign
