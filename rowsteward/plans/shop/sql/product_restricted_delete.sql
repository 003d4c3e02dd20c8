SELECT product.row_no, product_id,
       count(line.row_no) AS referencing_lines, count(line.row_no) > 0 AS blocked
FROM shop_products AS product
LEFT JOIN order_details AS line USING (product_id)
WHERE stock_quantity = 0
GROUP BY ALL
