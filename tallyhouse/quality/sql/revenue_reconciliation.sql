WITH outcomes AS (
    SELECT l.*,
           CASE WHEN row_number() OVER (PARTITION BY invoice_line_id) > 1 THEN 'repeat'
                WHEN i.invoice_id IS NULL THEN 'no_invoice'
                WHEN invoice_date IS NULL THEN 'undated'
                ELSE 'reported' END AS outcome
    FROM invoice_lines l LEFT JOIN latest_invoices i ON i.invoice_id = l.invoice_id
)
SELECT ingestion_year, ingestion_month, outcome, count(*) AS row_count,
       count(*) - count(extended_price) AS null_amounts, coalesce(sum(extended_price), 0) AS gross_revenue
FROM outcomes
GROUP BY ALL
