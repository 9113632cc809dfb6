WITH landings AS (
    SELECT 'invoices' AS table_name, last_edited_when::DATE AS edit_day, batch_day FROM landed_invoices
    UNION ALL
    SELECT 'invoice_lines', last_edited_when::DATE, batch_day FROM landed_invoice_lines
),
needs AS (
    SELECT table_name, (max(edit_day) OVER earlier - edit_day + 1)::INTEGER AS lookback_days
    FROM landings
    WINDOW earlier AS (
        PARTITION BY table_name ORDER BY batch_day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT *, (SELECT count(*) FROM needs n WHERE n.table_name = l.table_name AND n.lookback_days > l.lookback_days)
    AS missed_rows
FROM (SELECT table_name, lookback_days, count(*) AS recovered_rows FROM needs WHERE lookback_days > 0 GROUP BY ALL) l
