WITH o AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY file_date DESC NULLS LAST, created_at DESC NULLS LAST,
                 website_session_id ASC NULLS FIRST, user_id ASC NULLS FIRST,
                 product_Id ASC NULLS FIRST, amount ASC NULLS FIRST) = 1
)
SELECT order_id, created_at, website_session_id, user_id, product_Id, amount, file_date FROM o
