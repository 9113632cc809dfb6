SELECT CASE grouping(delivery_country, delivery_state_province, delivery_city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total' END AS geo_level,
       delivery_country, delivery_state_province, delivery_city, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT invoice_id) AS invoice_count, sum(revenue) AS net_revenue
FROM sales LEFT JOIN described_customers USING (customer_id)
GROUP BY ROLLUP (delivery_country, delivery_state_province, delivery_city)
HAVING count(*) > 0
