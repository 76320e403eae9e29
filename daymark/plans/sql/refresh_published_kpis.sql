WITH landed AS (SELECT file_date AS f FROM session_feed UNION SELECT file_date FROM order_feed),
s AS (
    SELECT *, lag(file_date) OVER w AS until FROM session_feed WHERE website_session_id IS NOT NULL
    WINDOW w AS (PARTITION BY website_session_id
        ORDER BY file_date DESC NULLS LAST, created_at DESC NULLS LAST,
                 utm_source ASC NULLS FIRST, utm_campaign ASC NULLS FIRST, utm_content ASC NULLS FIRST,
                 device_type ASC NULLS FIRST, http_referer ASC NULLS FIRST, user_id ASC NULLS FIRST,
                 is_repeat_session ASC NULLS FIRST)
),
o AS (
    SELECT *, lag(file_date) OVER w AS until FROM order_feed WHERE order_id IS NOT NULL
    WINDOW w AS (PARTITION BY order_id
        ORDER BY file_date DESC NULLS LAST, created_at DESC NULLS LAST,
                 website_session_id ASC NULLS FIRST, user_id ASC NULLS FIRST,
                 product_Id ASC NULLS FIRST, amount ASC NULLS FIRST)
),
-- Every landing date's figures, counted anew from the versions known by then.
visited AS (
    SELECT f, CAST(created_at AS DATE) AS day, count(*) AS sessions, count(DISTINCT user_id) AS users
    FROM landed JOIN s ON file_date <= f AND (until IS NULL OR until > f)
    WHERE created_at IS NOT NULL GROUP BY ALL
),
bought AS (
    SELECT f, CAST(created_at AS DATE) AS day, count(*) AS orders, sum(amount) AS revenue
    FROM landed JOIN o ON file_date <= f AND (until IS NULL OR until > f)
    WHERE created_at IS NOT NULL GROUP BY ALL
),
days AS (SELECT day FROM visited UNION SELECT day FROM bought),
known AS (
    SELECT f, day, coalesce(sessions, 0) AS sessions, coalesce(users, 0) AS users, coalesce(orders, 0) AS orders,
           CAST(coalesce(revenue, 0) AS DECIMAL(22,2)) AS revenue
    FROM landed CROSS JOIN days LEFT JOIN visited USING (f, day) LEFT JOIN bought USING (f, day)
),
steps AS (
    SELECT f AS file_date, day, sessions, users, orders, revenue, lag(sessions, 1, 0) OVER w AS sessions_before,
           lag(users, 1, 0) OVER w AS users_before, lag(orders, 1, 0) OVER w AS orders_before,
           CAST(lag(revenue, 1, 0) OVER w AS DECIMAL(22,2)) AS revenue_before
    FROM known WINDOW w AS (PARTITION BY day ORDER BY f)
)
SELECT * FROM steps
WHERE (sessions, users, orders, revenue) <> (sessions_before, users_before, orders_before, revenue_before)
