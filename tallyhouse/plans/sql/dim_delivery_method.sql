SELECT delivery_method_id AS delivery_method_key, delivery_method_name,
       2024 AS execution_year, 7 AS execution_month, 1 AS execution_day
FROM latest_delivery_methods
