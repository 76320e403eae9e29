SELECT 'utm_source' AS column_name, utm_source AS value, count(*) AS rows FROM session_feed GROUP BY utm_source
UNION ALL
SELECT 'utm_campaign' AS column_name, utm_campaign AS value, count(*) AS rows FROM session_feed GROUP BY utm_campaign
UNION ALL
SELECT 'utm_content' AS column_name, utm_content AS value, count(*) AS rows FROM session_feed GROUP BY utm_content
UNION ALL
SELECT 'device_type' AS column_name, device_type AS value, count(*) AS rows FROM session_feed GROUP BY device_type
