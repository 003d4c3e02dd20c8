SELECT email, count(*) AS row_count,
       count(DISTINCT customer_id) AS customer_count, min(row_no) AS first_row_no
FROM shop_customers
GROUP BY email
HAVING count(email) > 1
