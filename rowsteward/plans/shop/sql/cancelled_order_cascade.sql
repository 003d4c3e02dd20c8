SELECT *
FROM order_details AS line
WHERE NOT EXISTS (FROM shop_orders WHERE order_id = line.order_id AND status = 'cancelled')
