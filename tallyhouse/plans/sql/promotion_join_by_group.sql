SELECT invoice_line_id, special_deal_id AS promotion_key, buying_group_id,
       coalesce(invoice_date BETWEEN start_date AND end_date, false) AS in_period, extended_price AS gross_revenue
FROM latest_invoice_lines
LEFT JOIN latest_invoices USING (invoice_id)
LEFT JOIN latest_customers USING (customer_id)
LEFT JOIN latest_special_deals USING (buying_group_id)
