SELECT website_session_id, created_at, user_id, is_repeat_session, utm_source, utm_campaign, utm_content, device_type, http_referer, CAST(year(created_at) * 100 + month(created_at) AS INTEGER) AS year_month FROM session_feed
