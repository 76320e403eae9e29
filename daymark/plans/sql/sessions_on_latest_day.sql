SELECT * FROM session_feed
WHERE CAST(created_at AS DATE) = (SELECT max(file_date) FROM session_feed)
