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
co AS (
    SELECT o.*, ms.created_at AS session_created_at, ms.day, ms.utm_source, ms.utm_campaign
    FROM o JOIN ms USING (website_session_id)
),
m AS (SELECT *, epoch_us(created_at - session_created_at) / 60000000.0 AS minutes FROM co)
SELECT utm_source, utm_campaign, count(*) AS orders,
       quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.75) AS p75_minutes
FROM m WHERE minutes IS NOT NULL GROUP BY 1, 2
