-- Needs the relations "arriving" and "earlier", and returns both, all rows with their verdicts.
WITH loaded AS (FROM earlier WHERE verdict = 'loaded'), against_stored AS (
    SELECT *, CASE
        WHEN invalid THEN 'invalid'
        WHEN customer_id NOTNULL
                AND customer_id NOT IN (SELECT own_id FROM loaded WHERE table_name = 'shop_customers')
            OR order_id NOTNULL
                AND order_id NOT IN (SELECT own_id FROM loaded WHERE table_name = 'shop_orders')
            OR product_id NOTNULL
                AND product_id NOT IN (SELECT own_id FROM loaded WHERE table_name = 'shop_products')
            THEN 'foreign_key'
        WHEN own_id IN (SELECT own_id FROM loaded WHERE table_name = arriving.table_name)
            THEN 'key_stored'
        WHEN email IN (SELECT email FROM loaded) THEN 'email_stored'
    END AS verdict
    FROM arriving
), by_key AS (
    SELECT * REPLACE (coalesce(verdict, CASE
        WHEN row_no > min(row_no) OVER (PARTITION BY table_name, verdict, own_id) THEN 'duplicate_key'
    END) AS verdict)
    FROM against_stored
)
SELECT * REPLACE (coalesce(verdict, if(
    email NOTNULL AND row_no > min(row_no) OVER (PARTITION BY verdict, email),
    'duplicate_email',
    'loaded'
)) AS verdict)
FROM by_key
UNION ALL FROM earlier
