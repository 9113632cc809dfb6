WITH days AS (
    SELECT delivery_method_id,
           unnest((SELECT generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY) FROM sales))::DATE
               AS sales_date
    FROM sales GROUP BY delivery_method_id
),
series AS (
    SELECT d.delivery_method_id, sales_date, count(DISTINCT invoice_id) AS invoice_count,
           coalesce(sum(revenue), 0) AS net_revenue
    FROM days d
    LEFT JOIN sales s ON s.delivery_method_id IS NOT DISTINCT FROM d.delivery_method_id AND invoice_date = sales_date
    GROUP BY ALL
)
SELECT *,
       sum(net_revenue) OVER (in_order ROWS 6 PRECEDING) AS revenue_7_days,
       sum(net_revenue) OVER (in_order ROWS 27 PRECEDING) AS revenue_28_days,
       sum(net_revenue) OVER in_order AS running_revenue
FROM series
WINDOW in_order AS (PARTITION BY delivery_method_id ORDER BY sales_date)
