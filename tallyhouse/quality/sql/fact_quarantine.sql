SELECT invoice_line_id, l.invoice_id, extended_price,
       concat_ws(
           ',',
           CASE WHEN i.invoice_id IS NULL THEN 'no_invoice' END,
           CASE WHEN i.invoice_id IS NOT NULL AND c.customer_id IS NULL THEN 'no_customer' END,
           CASE WHEN i.invoice_id IS NOT NULL AND m.delivery_method_id IS NULL THEN 'no_delivery_method' END,
           CASE WHEN i.invoice_id IS NOT NULL AND p.person_id IS NULL THEN 'no_sales_person' END,
           CASE WHEN i.invoice_id IS NOT NULL AND invoice_date IS NULL THEN 'no_date' END,
           CASE WHEN s.stock_item_id IS NULL THEN 'no_product' END,
           CASE WHEN s.stock_item_id IS NOT NULL AND s.unit_price IS NULL THEN 'no_list_price' END,
           CASE WHEN quantity IS NULL OR quantity = 0 THEN 'bad_quantity' END,
           CASE WHEN l.unit_price IS NULL OR line_profit IS NULL OR extended_price IS NULL THEN 'no_amount' END
       ) AS reasons
FROM latest_invoice_lines l
LEFT JOIN latest_invoices i ON i.invoice_id = l.invoice_id
LEFT JOIN latest_customers c ON c.customer_id = i.customer_id
LEFT JOIN latest_delivery_methods m ON m.delivery_method_id = i.delivery_method_id
LEFT JOIN latest_people p ON p.person_id = i.salesperson_person_id
LEFT JOIN latest_stock_items s ON s.stock_item_id = l.stock_item_id
WHERE reasons <> ''
