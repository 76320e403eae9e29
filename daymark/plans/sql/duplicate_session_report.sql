WITH v AS (
    SELECT website_session_id, count(*) AS rows, count(DISTINCT file_date) AS files, min(file_date) AS first_file,
           max(file_date) AS last_file
    FROM session_feed WHERE website_session_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
),
k AS (
    SELECT website_session_id, count(*) AS versions FROM (
        SELECT DISTINCT website_session_id, created_at, user_id, is_repeat_session, utm_source, utm_campaign,
               utm_content, device_type, http_referer
        FROM session_feed WHERE website_session_id IS NOT NULL) GROUP BY 1
)
SELECT v.*, k.versions FROM v JOIN k USING (website_session_id)
