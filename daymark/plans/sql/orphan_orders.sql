WITH o AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY file_date DESC NULLS LAST, created_at DESC NULLS LAST,
                 website_session_id ASC NULLS FIRST, user_id ASC NULLS FIRST,
                 product_Id ASC NULLS FIRST, amount ASC NULLS FIRST) = 1
)
SELECT order_id, website_session_id, created_at, amount, file_date,
       CASE WHEN website_session_id IS NULL THEN 'null_session' ELSE 'unknown_session' END AS reason
FROM o
WHERE website_session_id IS NULL
   OR website_session_id NOT IN (SELECT website_session_id FROM session_feed WHERE website_session_id IS NOT NULL)
