SELECT max(invoice_line_id) AS high_water_id FROM invoice_lines
