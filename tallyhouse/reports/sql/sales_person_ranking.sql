WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY year, quarter ORDER BY net_revenue DESC) AS revenue_rank
    FROM (
        SELECT year(invoice_date)::INTEGER AS year, quarter(invoice_date)::INTEGER AS quarter,
               salesperson_person_id AS sales_person_key, full_name, count(DISTINCT invoice_id) AS invoice_count,
               count(DISTINCT customer_id) AS customer_count, sum(revenue) AS net_revenue,
               coalesce(sum(line_profit), 0) AS net_profit
        FROM sales LEFT JOIN latest_people ON person_id = salesperson_person_id
        WHERE salesperson_person_id IS NOT NULL
        GROUP BY ALL
    )
)
SELECT r.*, p.revenue_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.sales_person_key = r.sales_person_key AND p.year * 4 + p.quarter = r.year * 4 + r.quarter - 1
