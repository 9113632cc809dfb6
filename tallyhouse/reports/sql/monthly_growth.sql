WITH totals AS (
    SELECT customer_category_id, date_trunc('month', invoice_date)::DATE AS month_start, sum(revenue) AS revenue
    FROM sales LEFT JOIN latest_customers USING (customer_id) GROUP BY ALL
),
months AS (
    SELECT customer_category_id,
           unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM totals))::DATE
    FROM totals GROUP BY customer_category_id
),
series AS (
    SELECT customer_category_id, month_start, sum(revenue) AS net_revenue
    FROM (SELECT * FROM totals UNION ALL SELECT *, 0 FROM months) GROUP BY ALL
)
SELECT *,
       sum(net_revenue) OVER (PARTITION BY customer_category_id, year(month_start) ORDER BY month_start)
           AS year_to_date,
       net_revenue::DOUBLE / nullif(greatest(lag(net_revenue, 1) OVER in_order, 0), 0) AS month_ratio,
       net_revenue::DOUBLE / nullif(greatest(lag(net_revenue, 12) OVER in_order, 0), 0) AS year_ratio
FROM series
WINDOW in_order AS (PARTITION BY customer_category_id ORDER BY month_start)
