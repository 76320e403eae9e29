WITH g AS (
    SELECT website_session_id, created_at, user_id, is_repeat_session, utm_source, utm_campaign, utm_content,
           device_type, http_referer, file_date, count(*) AS n
    FROM session_feed GROUP BY ALL
)
SELECT file_date, CAST(sum(n) AS BIGINT) AS rows, count(DISTINCT website_session_id) AS distinct_sessions,
       CAST(sum(CASE WHEN website_session_id IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_ids,
       CAST(sum(CASE WHEN created_at IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_times,
       CAST(sum(CASE WHEN created_at IS NOT NULL AND CAST(created_at AS DATE) <> file_date THEN n ELSE 0 END) AS BIGINT) AS off_day,
       CAST(sum(n - 1) AS BIGINT) AS exact_repeats,
       CAST(sum(CASE WHEN user_id IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_users,
       CAST(sum(CASE WHEN device_type IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_devices,
       CAST(sum(CASE WHEN utm_source IS NULL THEN n ELSE 0 END) AS BIGINT) AS untagged
FROM g GROUP BY file_date
