WITH gaps AS (
    SELECT *,
           invoice_date - lag(invoice_date) OVER (PARTITION BY customer_id, stock_item_id ORDER BY invoice_date) AS gap
    FROM (SELECT DISTINCT customer_id, stock_item_id, invoice_date FROM invoiced_lines WHERE quantity > 0)
    WHERE customer_id IS NOT NULL AND stock_item_id IS NOT NULL AND invoice_date IS NOT NULL
)
SELECT customer_id AS customer_key, stock_item_id AS product_key, count(*) AS purchase_days,
       max(invoice_date) AS last_purchase, median(gap)::DOUBLE AS median_gap_days, max(gap)::INTEGER AS max_gap_days,
       DATE '2024-07-01' - last_purchase > max_gap_days AS is_overdue
FROM gaps
GROUP BY customer_id, stock_item_id
HAVING count(*) >= 3
