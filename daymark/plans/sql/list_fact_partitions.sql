WITH f AS (
    SELECT * FROM session_feed
    WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL AND CAST(created_at AS DATE) = file_date
)
SELECT CAST(year(created_at) * 100 + month(created_at) AS INTEGER) AS year_month, count(*) AS rows,
       count(DISTINCT website_session_id) AS sessions, min(CAST(created_at AS DATE)) AS first_day,
       max(CAST(created_at AS DATE)) AS last_day, count(DISTINCT CAST(created_at AS DATE)) AS days
FROM f GROUP BY 1
