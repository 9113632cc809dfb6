WITH days AS (
    SELECT unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))::DATE AS date FROM invoices
)
SELECT date, count(invoice_id) AS invoice_count
FROM days LEFT JOIN latest_invoices ON invoice_date = date
GROUP BY date
