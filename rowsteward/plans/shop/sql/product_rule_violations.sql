WITH tests AS (
    SELECT row_no, product_id,
           price <= 0 OR discount_price <= 0 OR discount_price >= price AS valid_discount,
           stock_quantity < 0 AS stock_nonnegative,
           name IS NULL OR price IS NULL OR stock_quantity IS NULL AS required,
           length(rtrim(name, ' ')) > 50 AS name_length,
           length(rtrim(description, ' ')) > 100 AS description_length
    FROM shop_products
)
SELECT row_no, rule_name, product_id
FROM (UNPIVOT tests ON COLUMNS(* EXCLUDE (row_no, product_id)) INTO NAME rule_name VALUE broken)
WHERE broken
