SELECT invoice_id AS invoice_key, date_key, revenue AS net_revenue, invoice_line_id, load_date
FROM invoiced_lines
WHERE invoice_date IS NOT NULL
