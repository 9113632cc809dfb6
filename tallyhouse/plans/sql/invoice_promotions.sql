SELECT invoice_id, customer_id, invoice_date, buying_group_id, promotion_key FROM promoted_invoices
