SELECT invoice_id, invoice_date, strftime(invoice_date, '%Y%m%d')::INTEGER AS date_key FROM latest_invoices
