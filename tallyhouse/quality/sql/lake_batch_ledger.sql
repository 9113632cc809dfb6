WITH landings AS (
    SELECT 'invoices' AS table_name, invoice_id AS row_id, last_edited_when::DATE AS edit_day, batch_day
    FROM landed_invoices
    UNION ALL
    SELECT 'invoice_lines', invoice_line_id, last_edited_when::DATE, batch_day FROM landed_invoice_lines
),
days AS (
    SELECT table_name, unnest(generate_series(min(batch_day), max(batch_day), INTERVAL 1 DAY))::DATE AS batch_day
    FROM landings GROUP BY table_name
)
SELECT table_name, batch_day, count(row_id) AS row_count, count(*) FILTER (batch_day > edit_day) AS late_rows,
       max(batch_day - edit_day)::INTEGER AS max_delay_days,
       max(max(row_id)) OVER so_far AS high_water_id, max(max(edit_day)) OVER so_far AS high_water_date
FROM days LEFT JOIN landings USING (table_name, batch_day)
GROUP BY table_name, batch_day
WINDOW so_far AS (PARTITION BY table_name ORDER BY batch_day)
