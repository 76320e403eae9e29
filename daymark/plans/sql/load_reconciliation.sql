WITH f AS (
    SELECT file_date, count(*) AS landed,
           CAST(sum(CASE WHEN website_session_id IS NOT NULL AND created_at IS NOT NULL AND CAST(created_at AS DATE) = file_date THEN 1 ELSE 0 END) AS BIGINT) AS loaded,
           CAST(sum(CASE WHEN website_session_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_key,
           CAST(sum(CASE WHEN website_session_id IS NOT NULL AND created_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_time,
           CAST(sum(CASE WHEN website_session_id IS NOT NULL AND created_at IS NOT NULL AND CAST(created_at AS DATE) <> file_date THEN 1 ELSE 0 END) AS BIGINT) AS off_day
    FROM session_feed GROUP BY file_date
),
e AS (
    SELECT CAST(created_at AS DATE) AS file_date, count(*) AS arrived_elsewhere FROM session_feed
    WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL AND CAST(created_at AS DATE) <> file_date
    GROUP BY 1
)
SELECT f.*, coalesce(e.arrived_elsewhere, 0) AS arrived_elsewhere FROM f LEFT JOIN e USING (file_date)
