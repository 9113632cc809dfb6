WITH buyers AS (
    SELECT customer_id AS customer_key, (DATE '2024-07-01' - max(invoice_date))::INTEGER AS recency_days,
           count(DISTINCT invoice_id) AS invoice_count, sum(revenue) AS net_revenue
    FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY invoice_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY net_revenue) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM buyers
