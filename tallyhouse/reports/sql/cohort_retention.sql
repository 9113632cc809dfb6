WITH active AS (
    SELECT *, min(sales_month) OVER (PARTITION BY customer_id) AS cohort_month,
           date_diff('month', cohort_month, sales_month) AS month_offset
    FROM (
        SELECT customer_id, date_trunc('month', invoice_date)::DATE AS sales_month, sum(revenue) AS revenue
        FROM sales WHERE customer_id IS NOT NULL GROUP BY ALL
    )
),
offsets AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(sales_month) FROM active))))
               AS month_offset
    FROM active GROUP BY cohort_month
)
SELECT o.cohort_month, o.month_offset::INTEGER AS month_offset, cohort_size, count(a.customer_id) AS active_customers,
       count(a.customer_id) FILTER (o.month_offset > 0 AND p.customer_id IS NULL) AS reactivated_customers,
       coalesce(sum(a.revenue), 0) AS net_revenue, active_customers / cohort_size AS retention
FROM offsets o
LEFT JOIN active a ON a.cohort_month = o.cohort_month AND a.month_offset = o.month_offset
LEFT JOIN active p ON p.customer_id = a.customer_id AND p.month_offset = a.month_offset - 1
GROUP BY o.cohort_month, o.month_offset, cohort_size
