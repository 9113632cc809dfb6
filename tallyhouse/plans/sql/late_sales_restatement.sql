WITH dated AS (
    SELECT *, load_date < DATE '2024-01-01' AS was_stored,
           min(load_date) OVER (PARTITION BY invoice_id) < DATE '2024-01-01' AS invoice_was_stored
    FROM invoiced_lines WHERE invoice_date < DATE '2024-01-01'
)
SELECT date_key, count(*) FILTER (was_stored) AS lines_before, count(*) AS lines_after,
       coalesce(sum(revenue) FILTER (was_stored), 0) AS revenue_before, coalesce(sum(revenue), 0) AS revenue_after,
       count(DISTINCT invoice_id) FILTER (invoice_was_stored AND NOT was_stored) AS reopened_invoices
FROM dated
GROUP BY date_key
HAVING lines_after > lines_before
