WITH landings AS (SELECT customer_id, min(batch_day) AS landed_on FROM landed_customers GROUP BY ALL),
early AS (
    SELECT customer_id, count(*) AS invoice_count, min(batch_day) AS inferred_on
    FROM latest_invoices LEFT JOIN landings USING (customer_id)
    WHERE customer_id IS NOT NULL AND (landed_on IS NULL OR batch_day < landed_on)
    GROUP BY ALL
)
SELECT customer_id AS customer_key,
       CASE WHEN landed_on IS NULL THEN 'Unknown' ELSE customer_name END AS customer_name,
       landed_on IS NULL AS is_placeholder, coalesce(invoice_count, 0) AS early_invoices, inferred_on, landed_on
FROM latest_customers JOIN landings USING (customer_id) FULL JOIN early USING (customer_id)
