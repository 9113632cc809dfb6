SELECT invoice_line_id, invoice_id, stock_item_id, l.batch_day, customer_id, delivery_method_id,
       salesperson_person_id, invoice_date, i.batch_day AS header_day, buying_group_id, promotion_key,
       s.unit_price AS list_price
FROM latest_invoice_lines l
LEFT JOIN promoted_invoices i USING (invoice_id)
LEFT JOIN latest_stock_items s USING (stock_item_id)
