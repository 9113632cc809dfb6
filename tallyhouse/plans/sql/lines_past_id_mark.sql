SELECT * EXCLUDE (batch_day)
FROM latest_invoice_lines
WHERE coalesce(invoice_line_id > (SELECT max(invoice_line_id) FROM invoice_lines WHERE ingestion_year < 2024), true)
