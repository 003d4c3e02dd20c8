WITH checked_customers AS (
    SELECT *, CASE
        WHEN customer_id IS NULL OR name IS NULL OR email IS NULL THEN 'not_null'
        WHEN length(rtrim(name, ' ')) > 50 OR length(rtrim(email, ' ')) > 50
            OR length(rtrim(phone, ' ')) > 50 THEN 'too_long'
    END AS fault
    FROM shop_customers
), keyed_customers AS (
    SELECT row_no, email, coalesce(fault, CASE
        WHEN row_no > min(row_no) OVER (PARTITION BY fault, customer_id) THEN 'duplicate_key'
    END) AS fault
    FROM checked_customers
), customers AS (
    SELECT row_no, coalesce(fault, if(
        row_no > min(row_no) OVER (PARTITION BY fault, email), 'duplicate_email', 'loaded'
    )) AS verdict
    FROM keyed_customers
), products AS (
    SELECT row_no, product_id, coalesce(fault, if(
        row_no > min(row_no) OVER (PARTITION BY fault, product_id), 'duplicate_key', 'loaded'
    )) AS verdict
    FROM (
        SELECT *, CASE
            WHEN product_id IS NULL OR name IS NULL OR price IS NULL OR stock_quantity IS NULL
                THEN 'not_null'
            WHEN length(rtrim(name, ' ')) > 50 OR length(rtrim(description, ' ')) > 100
                THEN 'too_long'
            WHEN price < 0 OR stock_quantity < 0 THEN 'check'
        END AS fault
        FROM shop_products
    )
), placed_orders AS (
    SELECT row_no, order_id, coalesce(fault, if(
        row_no > min(row_no) OVER (PARTITION BY fault, order_id), 'duplicate_key', 'loaded'
    )) AS verdict
    FROM (
        SELECT *, CASE
            WHEN order_id IS NULL OR status IS NULL THEN 'not_null'
            WHEN total_amount < 0
                OR status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
                THEN 'check'
            WHEN customer_id IS NOT NULL AND customer_id NOT IN (
                SELECT customer_id FROM shop_customers JOIN customers USING (row_no)
                WHERE verdict = 'loaded'
            ) THEN 'foreign_key'
        END AS fault
        FROM shop_orders
    )
), lines AS (
    SELECT row_no, coalesce(fault, if(
        row_no > min(row_no) OVER (PARTITION BY fault, order_detail_id), 'duplicate_key', 'loaded'
    )) AS verdict
    FROM (
        SELECT *, CASE
            WHEN order_detail_id IS NULL OR quantity IS NULL OR unit_price IS NULL THEN 'not_null'
            WHEN quantity <= 0 OR unit_price <= 0 THEN 'check'
            WHEN order_id IS NOT NULL
                AND order_id NOT IN (SELECT order_id FROM placed_orders WHERE verdict = 'loaded')
                THEN 'foreign_key'
            WHEN product_id IS NOT NULL
                AND product_id NOT IN (SELECT product_id FROM products WHERE verdict = 'loaded')
                THEN 'foreign_key'
        END AS fault
        FROM order_details
    )
)
SELECT 'shop_customers' AS table_name, row_no, verdict FROM customers
UNION ALL SELECT 'shop_products', row_no, verdict FROM products
UNION ALL SELECT 'shop_orders', row_no, verdict FROM placed_orders
UNION ALL SELECT 'order_details', row_no, verdict FROM lines
