SELECT status, stage, count(row_no) AS order_rows,
       coalesce(sum(total_amount), 0)::DECIMAL(24, 2) AS total_amount
FROM (
    VALUES (1, 'pending'), (2, 'processing'), (3, 'shipped'), (4, 'delivered'), (5, 'cancelled')
) AS allowed (stage, status)
LEFT JOIN shop_orders USING (status)
GROUP BY ALL
