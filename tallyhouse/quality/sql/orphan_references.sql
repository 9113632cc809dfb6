WITH uses (table_name, column_name, id, is_known) AS (
    SELECT 'invoice_lines', 'invoice_id', invoice_id,
           invoice_id IN (SELECT invoice_id FROM invoices)
    FROM latest_invoice_lines
    UNION ALL
    SELECT 'invoice_lines', 'stock_item_id', stock_item_id,
           stock_item_id IN (SELECT stock_item_id FROM stock_items)
    FROM latest_invoice_lines
    UNION ALL
    SELECT 'invoice_lines', 'package_type_id', package_type_id,
           package_type_id IN (SELECT code_id FROM code_lists WHERE list_name = 'package_type')
    FROM latest_invoice_lines
    UNION ALL
    SELECT 'invoices', 'customer_id', customer_id,
           customer_id IN (SELECT customer_id FROM customers)
    FROM latest_invoices
    UNION ALL
    SELECT 'invoices', 'delivery_method_id', delivery_method_id,
           delivery_method_id IN (SELECT delivery_method_id FROM delivery_methods)
    FROM latest_invoices
    UNION ALL
    SELECT 'invoices', 'salesperson_person_id', salesperson_person_id,
           salesperson_person_id IN (SELECT person_id FROM people)
    FROM latest_invoices
    UNION ALL
    SELECT 'customers', 'customer_category_id', customer_category_id,
           customer_category_id IN (SELECT code_id FROM code_lists WHERE list_name = 'customer_category')
    FROM latest_customers
    UNION ALL
    SELECT 'customers', 'buying_group_id', buying_group_id,
           buying_group_id IN (SELECT code_id FROM code_lists WHERE list_name = 'buying_group')
    FROM latest_customers
    UNION ALL
    SELECT 'customers', 'delivery_city_id', delivery_city_id,
           delivery_city_id IN (SELECT city_id FROM cities)
    FROM latest_customers
    UNION ALL
    SELECT 'stock_items', 'supplier_id', supplier_id,
           supplier_id IN (SELECT supplier_id FROM suppliers)
    FROM latest_stock_items
    UNION ALL
    SELECT 'stock_items', 'color_id', color_id,
           color_id IN (SELECT code_id FROM code_lists WHERE list_name = 'color')
    FROM latest_stock_items
    UNION ALL
    SELECT 'stock_items', 'unit_package_id', unit_package_id,
           unit_package_id IN (SELECT code_id FROM code_lists WHERE list_name = 'package_type')
    FROM latest_stock_items
    UNION ALL
    SELECT 'special_deals', 'buying_group_id', buying_group_id,
           buying_group_id IN (SELECT code_id FROM code_lists WHERE list_name = 'buying_group')
    FROM latest_special_deals
    UNION ALL
    SELECT 'cities', 'state_province_id', state_province_id,
           state_province_id IN (SELECT state_province_id FROM state_provinces)
    FROM latest_cities
    UNION ALL
    SELECT 'state_provinces', 'country_id', country_id,
           country_id IN (SELECT country_id FROM countries)
    FROM latest_state_provinces
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (NOT is_known) AS orphan_rows, count(DISTINCT id) FILTER (NOT is_known) AS orphan_ids
FROM uses
GROUP BY ALL
