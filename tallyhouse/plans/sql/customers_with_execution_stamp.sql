SELECT customer_id, customer_name, 2024 AS execution_year, 7 AS execution_month, 1 AS execution_day
FROM latest_customers
