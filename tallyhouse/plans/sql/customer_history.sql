WITH openings AS (
    SELECT * FROM landed_customers
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY batch_day)
    QUALIFY lag(batch_day) OVER in_order IS NULL
        OR customer_name IS DISTINCT FROM lag(customer_name) OVER in_order
        OR customer_category_id IS DISTINCT FROM lag(customer_category_id) OVER in_order
        OR buying_group_id IS DISTINCT FROM lag(buying_group_id) OVER in_order
        OR delivery_city_id IS DISTINCT FROM lag(delivery_city_id) OVER in_order
)
SELECT customer_id AS customer_key, batch_day AS valid_from,
       lead(batch_day) OVER (PARTITION BY customer_id ORDER BY batch_day) AS valid_to,
       valid_to IS NULL AS is_current,
       customer_name, customer_category_id, buying_group_id, delivery_city_id
FROM openings
