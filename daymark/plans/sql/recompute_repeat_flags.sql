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
e AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) = 1 THEN 0 ELSE 1 END AS expected
    FROM s WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT website_session_id, user_id, created_at, is_repeat_session AS stored, CAST(expected AS INTEGER) AS expected
FROM e WHERE is_repeat_session IS NULL OR is_repeat_session <> expected
