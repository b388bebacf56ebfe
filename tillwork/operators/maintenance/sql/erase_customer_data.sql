WITH closed AS (
    SELECT customer_id FROM customer_feed WHERE op IN ('upsert', 'delete') AND customer_id IS NOT NULL
    GROUP BY customer_id HAVING arg_max(op, seq) = 'delete'
), listed AS (
    SELECT 'shop_customers' AS table_name, id AS row_key, id AS customer_id,
        first_name, last_name, email, city, registered_at
    FROM shop_customers
    UNION
    SELECT 'customer_feed', seq, customer_id, first_name, last_name, email, city, registered_at FROM customer_feed
), judged AS (
    SELECT *, CASE
        WHEN NOT EXISTS (SELECT 1 FROM closed c WHERE c.customer_id = l.customer_id) THEN 'kept'
        WHEN table_name = 'customer_feed' OR customer_id IN (SELECT customer_id FROM shop_orders) THEN 'blanked'
        ELSE 'removed' END AS outcome
    FROM listed l
)
SELECT table_name, row_key, customer_id, outcome, first_name, last_name, email, city, registered_at
FROM judged WHERE outcome = 'kept'
UNION ALL
SELECT table_name, row_key, customer_id, outcome, NULL, NULL, NULL, NULL, NULL FROM judged WHERE outcome <> 'kept'
