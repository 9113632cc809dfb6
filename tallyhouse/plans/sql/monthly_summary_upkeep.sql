SELECT date_trunc('month', invoice_date)::DATE AS month_start, stock_item_id, count(*) AS line_count,
       sum(quantity)::BIGINT AS units, sum(revenue) AS net_revenue, coalesce(sum(line_profit), 0) AS net_profit
FROM sales
GROUP BY ALL
