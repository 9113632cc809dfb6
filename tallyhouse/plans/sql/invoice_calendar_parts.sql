SELECT invoice_id, invoice_date, year(invoice_date)::INTEGER AS year, month(invoice_date)::INTEGER AS month,
       day(invoice_date)::INTEGER AS day, quarter(invoice_date)::INTEGER AS quarter,
       dayofweek(invoice_date)::INTEGER + 1 AS day_of_week, dayofyear(invoice_date)::INTEGER AS day_of_year,
       weekofyear(invoice_date)::INTEGER AS week_of_year
FROM latest_invoices
