WITH customer_then AS (
    SELECT invoice_id, buying_group_id, delivery_city_id
    FROM latest_invoices i JOIN landed_customers c USING (customer_id)
    WHERE c.last_edited_when::DATE <= invoice_date
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY c.last_edited_when DESC, c.batch_day DESC) = 1
),
item_then AS (
    SELECT invoice_line_id, supplier_id, s.unit_price AS regular_unit_price
    FROM invoiced_lines JOIN landed_stock_items s USING (stock_item_id)
    WHERE last_edited_when::DATE <= invoice_date
    QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY last_edited_when DESC, batch_day DESC) = 1
)
SELECT invoice_line_id, invoice_date, buying_group_id, delivery_city_id, supplier_id, regular_unit_price,
       regular_unit_price::DECIMAL(38, 2) - unit_price AS discount_unit_price
FROM invoiced_lines LEFT JOIN customer_then USING (invoice_id) LEFT JOIN item_then USING (invoice_line_id)
WHERE invoice_date IS NOT NULL
