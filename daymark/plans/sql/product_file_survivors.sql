SELECT * FROM product_feed
WHERE product_Id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_Id, file_date ORDER BY created_at DESC NULLS LAST, product_name DESC NULLS LAST, list_price DESC NULLS LAST) = 1
