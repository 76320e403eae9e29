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
u AS (SELECT * FROM s WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
f AS (
    SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month, utm_source, utm_campaign
    FROM u QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) = 1
),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM u),
c AS (
    SELECT f.cohort_month, f.utm_source, f.utm_campaign,
           CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since, count(*) AS active_users
    FROM f JOIN a USING (user_id) GROUP BY 1, 2, 3, 4
),
z AS (SELECT cohort_month, utm_source, utm_campaign, count(*) AS cohort_users FROM f GROUP BY 1, 2, 3)
SELECT c.cohort_month, c.utm_source, c.utm_campaign, c.months_since, c.active_users, z.cohort_users,
       c.active_users / z.cohort_users AS retention
FROM c JOIN z ON c.cohort_month = z.cohort_month
 AND c.utm_source IS NOT DISTINCT FROM z.utm_source AND c.utm_campaign IS NOT DISTINCT FROM z.utm_campaign
