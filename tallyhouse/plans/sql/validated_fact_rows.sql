SELECT invoice_id AS invoice_key, l.customer_id AS customer_key, stock_item_id AS product_key,
       l.delivery_method_id AS delivery_method_key, l.salesperson_person_id AS sales_person_key, promotion_key,
       date_key, m.* EXCLUDE (invoice_line_id), invoice_line_id, load_date
FROM invoiced_lines l JOIN measured_lines m USING (invoice_line_id) JOIN promoted_invoices USING (invoice_id)
