WITH f AS (
    SELECT file_path,
           max(CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') END) AS header_line,
           CAST(sum(CASE WHEN line_no > 1 AND NOT regexp_matches(regexp_replace(line, '\r$', ''), '^\s*$') THEN 1 ELSE 0 END) AS BIGINT) AS data_lines
    FROM raw_lines GROUP BY file_path
),
d AS (
    SELECT 'website_sessions' AS feed, ['website_session_id', 'created_at', 'user_id', 'is_repeat_session', 'utm_source', 'utm_campaign', 'utm_content', 'device_type', 'http_referer'] AS declared
    UNION ALL SELECT 'orders', ['order_id', 'created_at', 'website_session_id', 'user_id', 'product_Id', 'amount']
    UNION ALL SELECT 'products', ['product_Id', 'created_at', 'product_name']
),
h AS (
    SELECT f.file_path, split_part(f.file_path, '/', 2) AS feed, CAST(split_part(f.file_path, '/', 3) AS DATE) AS file_date,
           string_split(f.header_line, ',') AS header, f.data_lines
    FROM f
)
SELECT h.file_path, h.feed, h.file_date, coalesce(h.header = d.declared, false) AS header_ok,
       list_filter(coalesce(d.declared, []), lambda x: NOT list_contains(h.header, x)) AS missing,
       list_filter(h.header, lambda x: NOT list_contains(coalesce(d.declared, []), x)) AS unexpected,
       h.data_lines
FROM h LEFT JOIN d USING (feed)
