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
),
u AS (
    SELECT CAST(year(s.created_at) * 100 + month(s.created_at) AS INTEGER) AS year_month, s.user_id,
           count(*) AS sessions, count(DISTINCT CAST(s.created_at AS DATE)) AS days_active,
           CAST(coalesce(sum(ot.orders), 0) AS BIGINT) AS orders
    FROM s LEFT JOIN ot USING (website_session_id)
    WHERE s.user_id IS NOT NULL AND s.created_at IS NOT NULL
    GROUP BY 1, 2
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year_month ORDER BY sessions DESC) AS INTEGER) AS rank FROM u)
SELECT year_month, user_id, sessions, days_active, orders, rank FROM r WHERE rank <= 10
