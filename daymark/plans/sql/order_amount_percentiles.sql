WITH o AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY file_date DESC NULLS LAST, created_at DESC NULLS LAST,
                 website_session_id ASC NULLS FIRST, user_id ASC NULLS FIRST,
                 product_Id ASC NULLS FIRST, amount ASC NULLS FIRST) = 1
)
SELECT CAST(year(created_at) * 100 + month(created_at) AS INTEGER) AS year_month, count(*) AS orders,
       avg(CAST(amount AS DOUBLE)) AS mean_amount,
       quantile_cont(CAST(amount AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(amount AS DOUBLE), 0.9) AS p90,
       quantile_cont(CAST(amount AS DOUBLE), 0.99) AS p99
FROM o WHERE amount IS NOT NULL GROUP BY 1
