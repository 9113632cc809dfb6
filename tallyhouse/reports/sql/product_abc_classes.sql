WITH ranked AS (
    SELECT stock_item_id AS product_key, sum(revenue) AS net_revenue, row_number() OVER in_order AS revenue_rank,
           sum(sum(revenue)) OVER in_order AS so_far, sum(sum(revenue)) OVER () AS whole
    FROM sales WHERE stock_item_id IS NOT NULL
    GROUP BY stock_item_id HAVING sum(revenue) > 0
    WINDOW in_order AS (ORDER BY sum(revenue) DESC, stock_item_id)
)
SELECT product_key, net_revenue, revenue_rank, so_far::DOUBLE / whole AS cumulative_share,
       CASE WHEN (so_far - net_revenue) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - net_revenue) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
