SELECT invoice_line_id, invoice_date, customer_name, customer_category_name, delivery_country,
       full_name AS sales_person_name, delivery_method_name, stock_item_name AS product_name, supplier_name,
       quantity, extended_price AS gross_revenue, revenue AS net_revenue
FROM invoiced_lines
LEFT JOIN described_customers USING (customer_id)
LEFT JOIN described_items USING (stock_item_id)
LEFT JOIN latest_delivery_methods USING (delivery_method_id)
LEFT JOIN latest_people ON person_id = salesperson_person_id
