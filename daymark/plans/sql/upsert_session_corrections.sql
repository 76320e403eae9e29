WITH f AS (
    SELECT * FROM session_feed WHERE website_session_id IS NOT NULL
),
ranked AS (
    SELECT *, file_date < DATE '2024-07-01' AS early,
           row_number() OVER (
               PARTITION BY website_session_id, file_date < DATE '2024-07-01'
               ORDER BY file_date DESC NULLS LAST, created_at DESC NULLS LAST,
                        utm_source ASC NULLS FIRST, utm_campaign ASC NULLS FIRST, utm_content ASC NULLS FIRST,
                        device_type ASC NULLS FIRST, http_referer ASC NULLS FIRST, user_id ASC NULLS FIRST,
                        is_repeat_session ASC NULLS FIRST) AS rn
    FROM f
),
tgt AS (SELECT *, CAST(year(created_at) * 100 + month(created_at) AS INTEGER) AS year_month FROM ranked
        WHERE early AND rn = 1 AND created_at IS NOT NULL),
src AS (SELECT *, CAST(year(created_at) * 100 + month(created_at) AS INTEGER) AS year_month FROM ranked
        WHERE NOT early AND rn = 1 AND created_at IS NOT NULL)
SELECT website_session_id, created_at, user_id, is_repeat_session, utm_source, utm_campaign, utm_content,
       device_type, http_referer, file_date, year_month
FROM src
UNION ALL
SELECT website_session_id, created_at, user_id, is_repeat_session, utm_source, utm_campaign, utm_content,
       device_type, http_referer, file_date, year_month
FROM tgt
WHERE NOT EXISTS (
    SELECT 1 FROM src WHERE src.website_session_id = tgt.website_session_id AND src.year_month = tgt.year_month
)
