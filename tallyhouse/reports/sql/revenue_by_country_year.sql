SELECT delivery_country, year(invoice_date)::INTEGER AS year, count(DISTINCT invoice_id) AS invoice_count,
       count(*) AS line_count, sum(revenue) AS net_revenue, coalesce(sum(line_profit), 0) AS net_profit
FROM sales LEFT JOIN described_customers USING (customer_id)
GROUP BY ALL
