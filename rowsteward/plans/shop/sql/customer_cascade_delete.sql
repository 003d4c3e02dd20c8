WITH gone_customers AS (FROM shop_customers WHERE registration_date <= DATE '2020-01-01'),
     gone_orders AS (FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM gone_customers))
SELECT 'shop_customers' AS table_name, row_no, customer_id AS own_id FROM gone_customers
UNION ALL
SELECT 'shop_orders', row_no, order_id FROM gone_orders
UNION ALL
SELECT 'order_details', row_no, order_detail_id
FROM order_details
WHERE order_id IN (SELECT order_id FROM gone_orders)
