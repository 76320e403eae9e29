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
ms AS (
    SELECT *, CAST(created_at AS DATE) AS day FROM s WHERE created_at IS NOT NULL
)
SELECT day, utm_source, utm_campaign, count(*) AS sessions, count(DISTINCT user_id) AS users,
       CAST(sum(CASE WHEN is_repeat_session = 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_sessions,
       CAST(sum(CASE WHEN is_repeat_session = 0 THEN 1 ELSE 0 END) AS BIGINT) AS new_sessions
FROM ms GROUP BY day, utm_source, utm_campaign
