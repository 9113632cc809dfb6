SELECT * EXCLUDE (batch_day), 2024 AS ingestion_year, 7 AS ingestion_month, 1 AS ingestion_day
FROM latest_invoice_lines
