WITH heads AS (
    SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_id IS NOT NULL ORDER BY row_no
), lines AS (
    SELECT DISTINCT ON (order_detail_id) *
    FROM order_details
    WHERE order_detail_id IS NOT NULL
    ORDER BY row_no
), compared AS (
    SELECT order_id, count(heads.row_no) > 0 AS has_order, min(total_amount) AS total_amount,
           coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0)::DECIMAL(32, 2) AS line_total,
           count(lines.row_no) AS line_count
    FROM heads
    FULL JOIN lines USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
SELECT order_id,
       CASE
           WHEN NOT has_order THEN 'no_order'
           WHEN line_count = 0 THEN 'no_lines'
           WHEN total_amount IS NULL THEN 'no_total'
           WHEN total_amount <> line_total THEN 'mismatch'
       END AS problem,
       total_amount, line_total, line_count
FROM compared
WHERE problem IS NOT NULL
