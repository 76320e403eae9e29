SELECT DISTINCT utm_source FROM session_feed
