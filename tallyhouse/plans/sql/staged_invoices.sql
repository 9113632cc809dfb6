SELECT invoice_id, customer_id, delivery_method_id, salesperson_person_id, invoice_date, batch_day AS header_day
FROM latest_invoices
