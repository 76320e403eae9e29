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
n AS (
    SELECT CAST(created_at AS DATE) AS day, utm_source, utm_campaign, count(*) AS sessions
    FROM s WHERE created_at IS NOT NULL GROUP BY ALL
),
spans AS (SELECT utm_source, utm_campaign, min(day) AS first_day, (SELECT max(day) FROM n) AS last_day FROM n GROUP BY ALL),
days AS (
    SELECT utm_source, utm_campaign, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
),
series AS (
    SELECT days.*, coalesce(n.sessions, 0) AS sessions FROM days LEFT JOIN n
    ON n.day = days.day AND n.utm_source IS NOT DISTINCT FROM days.utm_source AND n.utm_campaign IS NOT DISTINCT FROM days.utm_campaign
),
earlier AS (
    SELECT a.day, a.utm_source, a.utm_campaign, a.sessions, b.sessions AS before, median(b.sessions) OVER g AS expected, count(*) OVER g AS weeks
    FROM series a JOIN series b
    ON a.utm_source IS NOT DISTINCT FROM b.utm_source AND a.utm_campaign IS NOT DISTINCT FROM b.utm_campaign
       AND a.day - b.day IN (7, 14, 21, 28, 35, 42, 49, 56)
    WINDOW g AS (PARTITION BY a.utm_source, a.utm_campaign, a.day)
),
judged AS (
    SELECT day, utm_source, utm_campaign, sessions, expected, (sessions - expected)
               / greatest(1.4826 * median(abs(before - expected)), sqrt(expected), 1) AS score
    FROM earlier WHERE weeks = 8 GROUP BY day, utm_source, utm_campaign, sessions, expected
)
SELECT *, CASE WHEN score > 4 THEN 'surge' WHEN score < -4 THEN 'outage' ELSE 'normal' END AS verdict FROM judged
