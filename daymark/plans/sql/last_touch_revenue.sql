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
o AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY file_date DESC NULLS LAST, created_at DESC NULLS LAST,
                 website_session_id ASC NULLS FIRST, user_id ASC NULLS FIRST,
                 product_Id ASC NULLS FIRST, amount ASC NULLS FIRST) = 1
),
tagged AS (
    SELECT user_id, created_at, website_session_id, utm_source, utm_campaign FROM s
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND utm_source IS NOT NULL
),
credited AS (
    SELECT o.order_id, any_value(o.user_id) AS user_id, any_value(o.amount) AS amount,
           arg_max(struct_pack(a := t.utm_source, b := t.utm_campaign), struct_pack(x := t.created_at, y := t.website_session_id))
               FILTER (WHERE t.user_id IS NOT NULL) AS c
    FROM o LEFT JOIN tagged t ON t.user_id = o.user_id AND t.created_at <= o.created_at
    WHERE o.user_id IS NOT NULL
    GROUP BY o.order_id
)
SELECT c.a AS utm_source, c.b AS utm_campaign, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS revenue
FROM credited GROUP BY c.a, c.b
