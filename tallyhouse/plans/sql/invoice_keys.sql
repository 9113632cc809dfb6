SELECT invoice_id AS invoice_key, customer_id AS customer_key, delivery_method_id AS delivery_method_key,
       salesperson_person_id AS sales_person_key
FROM latest_invoices
