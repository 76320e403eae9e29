WITH stated AS (
    SELECT product_Id, file_date, max(list_price) AS list_price FROM price_feed
    WHERE product_Id IS NOT NULL AND list_price IS NOT NULL GROUP BY ALL
),
earlier AS (
    SELECT product_Id, file_date, max(list_price) AS list_price FROM product_feed f
    WHERE list_price IS NOT NULL AND product_Id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM stated WHERE stated.product_Id = f.product_Id AND stated.file_date <= f.file_date)
    GROUP BY ALL
),
both_feeds AS (SELECT * FROM stated UNION ALL SELECT * FROM earlier),
changed AS (
    SELECT * FROM both_feeds
    QUALIFY list_price IS DISTINCT FROM lag(list_price) OVER (PARTITION BY product_Id ORDER BY file_date)
),
history AS (
    SELECT CAST(product_Id AS BIGINT) AS product_Id, list_price, file_date AS valid_from,
           lead(file_date) OVER (PARTITION BY product_Id ORDER BY file_date) AS valid_to
    FROM changed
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
t AS (SELECT product_Id, amount, CAST(created_at AS DATE) AS day FROM o),
h AS (
    SELECT product_Id, valid_from, list_price,
           (SELECT count(*) FROM t WHERE t.product_Id = history.product_Id AND day >= valid_from AND (valid_to IS NULL OR day < valid_to)) AS orders,
           (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) FROM t
            WHERE t.product_Id = history.product_Id AND day >= valid_from AND (valid_to IS NULL OR day < valid_to)) AS revenue,
           (SELECT count(*) FROM t WHERE day >= valid_from AND (valid_to IS NULL OR day < valid_to)) AS shop_orders
    FROM history
),
shares AS (SELECT *, orders / nullif(shop_orders, 0) AS order_share FROM h)
SELECT *, CAST(list_price AS DOUBLE) / nullif(lag(CAST(list_price AS DOUBLE)) OVER w, 0) AS price_ratio,
       order_share / nullif(lag(order_share) OVER w, 0) AS share_ratio
FROM shares WINDOW w AS (PARTITION BY product_Id ORDER BY valid_from)
