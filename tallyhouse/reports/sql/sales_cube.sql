SELECT grouping(customer_category_name, buying_group_name, delivery_method_name)::INTEGER AS rolled_up,
       customer_category_name, buying_group_name, delivery_method_name,
       count(DISTINCT invoice_id) AS invoice_count, sum(quantity)::BIGINT AS units, sum(revenue) AS net_revenue,
       coalesce(sum(line_profit), 0) AS net_profit
FROM sales
LEFT JOIN described_customers USING (customer_id)
LEFT JOIN latest_delivery_methods USING (delivery_method_id)
GROUP BY CUBE (customer_category_name, buying_group_name, delivery_method_name)
HAVING count(*) > 0
