SELECT row_no, order_id, product_id,
       if(order_id IS NULL OR product_id IS NULL, 'null_key', 'duplicate_key') AS problem,
       if(problem = 'null_key', NULL, count(*) OVER (PARTITION BY order_id, product_id)) AS key_rows
FROM order_details
QUALIFY key_rows IS DISTINCT FROM 1
