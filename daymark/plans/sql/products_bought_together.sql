WITH o AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY file_date DESC NULLS LAST, created_at DESC NULLS LAST,
                 website_session_id ASC NULLS FIRST, user_id ASC NULLS FIRST,
                 product_Id ASC NULLS FIRST, amount ASC NULLS FIRST) = 1
),
b AS (SELECT DISTINCT user_id, product_Id FROM o WHERE user_id IS NOT NULL),
n AS (SELECT product_Id, count(*) AS buyers FROM b GROUP BY product_Id),
p AS (
    SELECT x.product_Id AS product_a, y.product_Id AS product_b, count(*) AS buyers_both
    FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_Id < y.product_Id
    GROUP BY ALL
)
SELECT product_a, product_b, buyers_both, na.buyers AS buyers_a, nb.buyers AS buyers_b,
       buyers_both * (SELECT count(DISTINCT user_id) FROM b) / (na.buyers * nb.buyers) AS lift
FROM p JOIN n na ON na.product_Id = product_a JOIN n nb ON nb.product_Id = product_b
