SELECT customer_id,
       CASE WHEN batch_day < DATE '2024-01-01' THEN 'UNCHANGE'
            WHEN customer_id IN (SELECT customer_id FROM customers WHERE ingestion_year < 2024) THEN 'UPDATE'
            ELSE 'INSERT' END AS action,
       * EXCLUDE (customer_id, last_edited_when, batch_day)
FROM latest_customers
