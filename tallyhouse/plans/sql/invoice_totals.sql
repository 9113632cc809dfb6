SELECT invoice_id AS invoice_key, customer_id AS customer_key, delivery_method_id AS delivery_method_key,
       strftime(invoice_date, '%Y%m%d')::INTEGER AS date_key,
       count(invoice_line_id) AS line_count,
       count(DISTINCT stock_item_id) AS product_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * l.unit_price::DECIMAL(38, 2)), 0) AS net_revenue,
       coalesce(sum(tax_amount), 0) AS tax_amount,
       coalesce(sum(extended_price), 0) AS gross_revenue,
       coalesce(sum(quantity * typical_weight_per_unit::DECIMAL(38, 3)), 0) AS shipped_weight
FROM latest_invoices
LEFT JOIN latest_invoice_lines l USING (invoice_id)
LEFT JOIN latest_stock_items USING (stock_item_id)
GROUP BY 1, 2, 3, 4
