WITH cells AS (
    FROM (
        SELECT customer_id, batch_day, customer_name, phone_number, fax_number, website_url,
               bill_to_customer_id::VARCHAR AS bill_to_customer_id,
               customer_category_id::VARCHAR AS customer_category_id,
               buying_group_id::VARCHAR AS buying_group_id,
               account_opened_date::VARCHAR AS account_opened_date,
               delivery_city_id::VARCHAR AS delivery_city_id
        FROM landed_customers
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (customer_id, batch_day))))
)
SELECT customer_id, batch_day, column_name, lag(cell) OVER in_order AS old_value, cell AS new_value
FROM cells
WINDOW in_order AS (PARTITION BY customer_id, column_name ORDER BY batch_day)
QUALIFY lag(batch_day) OVER in_order IS NOT NULL AND old_value IS DISTINCT FROM new_value
