WITH landings AS (
    SELECT 'invoices' AS table_name, invoice_id AS row_id, last_edited_when::DATE AS edit_day, batch_day
    FROM landed_invoices
    UNION ALL
    SELECT 'invoice_lines', invoice_line_id, last_edited_when::DATE, batch_day FROM landed_invoice_lines
)
SELECT table_name, row_id, batch_day,
       row_id <= max(row_id) OVER earlier AS missed_by_id,
       edit_day <= max(edit_day) OVER earlier AS missed_by_date
FROM landings
WINDOW earlier AS (
    PARTITION BY table_name ORDER BY batch_day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY missed_by_id OR missed_by_date
