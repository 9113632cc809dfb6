SELECT invoice_id AS invoice_key, l.customer_id AS customer_key, l.stock_item_id AS product_key,
       delivery_method_id AS delivery_method_key, salesperson_person_id AS sales_person_key,
       special_deal_id AS promotion_key, date_key, quantity,
       l.unit_price AS net_unit_price,
       s.unit_price AS regular_unit_price,
       s.unit_price::DECIMAL(38, 2) - l.unit_price AS discount_unit_price,
       unit_cost, unit_profit, gross_revenue, net_revenue, cost_amount, gross_profit, net_profit
FROM invoiced_lines l
JOIN (SELECT * EXCLUDE (quantity) FROM measured_lines) USING (invoice_line_id)
JOIN runs r ON load_date BETWEEN r.first_batch AND r.last_batch
LEFT JOIN seen_stock_items s ON s.execution_date = r.execution_date AND s.stock_item_id = l.stock_item_id
LEFT JOIN seen_customers c ON c.execution_date = r.execution_date AND c.customer_id = l.customer_id
LEFT JOIN seen_special_deals d
    ON d.execution_date = r.execution_date AND d.buying_group_id = c.buying_group_id
    AND invoice_date BETWEEN start_date AND end_date
QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY start_date DESC, special_deal_id DESC) = 1
