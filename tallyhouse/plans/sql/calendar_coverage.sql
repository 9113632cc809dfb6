WITH days AS (SELECT unnest(generate_series(DATE '1750-01-01', DATE '2024-07-01', INTERVAL 1 DAY))::DATE AS date)
SELECT strftime(date, '%Y%m%d')::INTEGER AS date_key, date, year(date)::INTEGER AS year,
       month(date)::INTEGER AS month, day(date)::INTEGER AS day, quarter(date)::INTEGER AS quarter,
       dayofweek(date)::INTEGER + 1 AS day_of_week, dayofyear(date)::INTEGER AS day_of_year,
       weekofyear(date)::INTEGER AS week_of_year, count(invoice_id) AS invoice_count
FROM days LEFT JOIN latest_invoices ON invoice_date = date
GROUP BY date
