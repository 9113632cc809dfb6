WITH totals AS (
    SELECT delivery_country, year(invoice_date)::INTEGER AS year, quarter(invoice_date)::INTEGER AS quarter,
           stock_item_id, sum(quantity)::BIGINT AS units, sum(revenue) AS net_revenue
    FROM sales LEFT JOIN described_customers USING (customer_id)
    WHERE stock_item_id IS NOT NULL
    GROUP BY ALL
)
SELECT delivery_country, year, quarter,
       row_number() OVER (
           PARTITION BY delivery_country, year, quarter ORDER BY net_revenue DESC, stock_item_id
       )::INTEGER AS revenue_rank,
       stock_item_id AS product_key, stock_item_name AS product_name, units, net_revenue
FROM totals LEFT JOIN latest_stock_items USING (stock_item_id)
QUALIFY revenue_rank <= 10
