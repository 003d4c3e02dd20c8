-- Each batch takes three steps, parents first.
WITH early_lines AS (
    FROM order_details
    WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_date < DATE '2025-01-01')
), staged AS MATERIALIZED (
    SELECT 'shop_customers' AS table_name, row_no, customer_id AS own_id, email,
           if(registration_date < DATE '2025-01-01', 1, 4) AS step,
           own_id ISNULL OR name ISNULL OR email ISNULL OR length(rtrim(name, ' ')) > 50
               OR length(rtrim(email, ' ')) > 50 OR length(rtrim(phone, ' ')) > 50 AS invalid
    FROM shop_customers
    UNION ALL BY NAME
    SELECT 'shop_products' AS table_name, row_no, product_id AS own_id,
           if(product_id IN (SELECT product_id FROM early_lines), 1, 4) AS step,
           own_id ISNULL OR name ISNULL OR coalesce(price, -1) < 0 OR coalesce(stock_quantity, -1) < 0
               OR length(rtrim(name, ' ')) > 50 OR length(rtrim(description, ' ')) > 100 AS invalid
    FROM shop_products
    UNION ALL BY NAME
    SELECT 'shop_orders' AS table_name, row_no, order_id AS own_id, customer_id,
           if(order_date < DATE '2025-01-01', 2, 5) AS step,
           own_id ISNULL OR status ISNULL OR total_amount < 0
               OR status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
               AS invalid
    FROM shop_orders
    UNION ALL BY NAME
    SELECT 'order_details' AS table_name, row_no, order_detail_id AS own_id, order_id, product_id,
           if(row_no IN (SELECT row_no FROM early_lines), 3, 6) AS step,
           own_id ISNULL OR coalesce(quantity, 0) <= 0 OR coalesce(unit_price, 0) <= 0 AS invalid
    FROM order_details
), step_1 AS MATERIALIZED (
    WITH arriving AS (FROM staged WHERE step = 1),
         earlier AS (SELECT *, 'loaded' AS verdict FROM staged WHERE false)
    FROM (${judged_shop_rows})
), step_2 AS MATERIALIZED (
    WITH arriving AS (FROM staged WHERE step = 2), earlier AS (FROM step_1) FROM (${judged_shop_rows})
), step_3 AS MATERIALIZED (
    WITH arriving AS (FROM staged WHERE step = 3), earlier AS (FROM step_2) FROM (${judged_shop_rows})
), step_4 AS MATERIALIZED (
    WITH arriving AS (FROM staged WHERE step = 4), earlier AS (FROM step_3) FROM (${judged_shop_rows})
), step_5 AS MATERIALIZED (
    WITH arriving AS (FROM staged WHERE step = 5), earlier AS (FROM step_4) FROM (${judged_shop_rows})
), step_6 AS MATERIALIZED (
    WITH arriving AS (FROM staged WHERE step = 6), earlier AS (FROM step_5) FROM (${judged_shop_rows})
)
SELECT table_name, row_no, if(step <= 3, 1, 2) AS batch_no, verdict FROM step_6
