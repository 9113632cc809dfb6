SELECT ingestion_year, ingestion_month, rows_before, count(*) AS rows_after,
       count(DISTINCT ingestion_day) AS batch_days, coalesce(sum(extended_price), 0) AS extended_total
FROM landed_invoice_lines
JOIN (SELECT ingestion_year, ingestion_month, count(*) AS rows_before FROM invoice_lines GROUP BY ALL)
    USING (ingestion_year, ingestion_month)
GROUP BY ALL
