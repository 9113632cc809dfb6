WITH delays AS (
    SELECT date_trunc('month', invoice_date)::DATE AS month_start, revenue,
           greatest(load_date - last_day(invoice_date), 0)::INTEGER AS days_after_close,
           cume_dist() OVER (PARTITION BY month_start ORDER BY days_after_close) AS loaded_share
    FROM invoiced_lines WHERE invoice_date IS NOT NULL
)
SELECT month_start, days_after_close, count(*) AS line_count, coalesce(sum(revenue), 0) AS net_revenue, loaded_share
FROM delays
GROUP BY ALL
