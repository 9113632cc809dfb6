SELECT supplier_id, year(invoice_date)::INTEGER AS year, supplier_name,
       count(DISTINCT stock_item_id) AS product_count, sum(revenue) AS net_revenue,
       sum(revenue - line_profit) AS cost_amount, sum(line_profit) AS net_profit,
       CASE WHEN net_revenue > 0 THEN net_profit::DOUBLE / net_revenue END AS margin,
       count(*) FILTER (quantity > 0 AND line_profit < 0) AS loss_lines
FROM sales LEFT JOIN described_items USING (stock_item_id)
WHERE line_profit IS NOT NULL
GROUP BY 1, 2, 3
