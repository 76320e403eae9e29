WITH r AS (
    SELECT CAST(created_at AS DATE) AS event_day, CAST(file_date - CAST(created_at AS DATE) AS INTEGER) AS lag_days,
           count(*) AS rows, count(DISTINCT order_id) AS orders
    FROM order_feed WHERE created_at IS NOT NULL GROUP BY 1, 2
)
SELECT event_day, lag_days, rows, orders, rows / sum(rows) OVER (PARTITION BY event_day) AS share FROM r
