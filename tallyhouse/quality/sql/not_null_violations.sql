WITH filled (table_name, row_count, counts) AS (
    SELECT 'dim_customer', count(*), MAP {
        'customer_key': count(customer_id), 'customer_name': count(customer_name),
        'open_date_key': count(account_opened_date), 'delivery_city': count(delivery_city),
        'delivery_state_province': count(delivery_state_province), 'delivery_country': count(delivery_country)
    } FROM described_customers
    UNION ALL
    SELECT 'dim_delivery_method', count(*), MAP {
        'delivery_method_key': count(delivery_method_id), 'delivery_method_name': count(delivery_method_name)
    } FROM latest_delivery_methods
    UNION ALL
    SELECT 'dim_sales_person', count(*), MAP {
        'sales_person_key': count(person_id), 'full_name': count(full_name)
    } FROM latest_people
    UNION ALL
    SELECT 'dim_promotion', count(*), MAP {
        'promotion_key': count(special_deal_id), 'promotion_description': count(deal_description),
        'start_date': count(start_date), 'end_date': count(end_date)
    } FROM latest_special_deals
    UNION ALL
    SELECT 'dim_product', count(*), MAP {
        'product_key': count(stock_item_id), 'product_name': count(stock_item_name),
        'supplier_name': count(supplier_name), 'package_type_name': count(package_type_name),
        'tax_rate': count(tax_rate), 'unit_price': count(unit_price),
        'recommended_retail_price': count(recommended_retail_price),
        'typical_weight_per_unit': count(typical_weight_per_unit)
    } FROM described_items
    UNION ALL
    SELECT 'fact_sales', count(*), MAP {
        'invoice_key': count(invoice_id), 'customer_key': count(customer_id), 'product_key': count(stock_item_id),
        'delivery_method_key': count(delivery_method_id), 'sales_person_key': count(salesperson_person_id),
        'date_key': count(date_key), 'quantity': count(m.quantity), 'net_unit_price': count(net_unit_price),
        'regular_unit_price': count(regular_unit_price), 'discount_unit_price': count(discount_unit_price),
        'unit_cost': count(unit_cost), 'unit_profit': count(unit_profit), 'gross_revenue': count(gross_revenue),
        'net_revenue': count(net_revenue), 'cost_amount': count(cost_amount), 'gross_profit': count(gross_profit),
        'net_profit': count(net_profit)
    } FROM invoiced_lines JOIN measured_lines m USING (invoice_line_id)
)
SELECT table_name, unnest(map_keys(counts)) AS column_name, row_count,
       row_count - unnest(map_values(counts)) AS null_count
FROM filled
