WITH colors AS (
    SELECT execution_date, code_id AS color_id, code_name AS color_name
    FROM seen_code_lists WHERE list_name = 'color'
),
packages AS (
    SELECT execution_date, code_id AS unit_package_id, code_name AS package_type_name
    FROM seen_code_lists WHERE list_name = 'package_type'
)
SELECT stock_item_id AS product_key, stock_item_name AS product_name, supplier_name, color_name, package_type_name,
       brand, item_size, barcode, tax_rate, unit_price, recommended_retail_price, typical_weight_per_unit,
       CASE WHEN tag_list IS NOT NULL THEN coalesce(array_to_string(tag_list, '|'), '') END AS tags, manufacturer,
       year(execution_date)::INTEGER AS execution_year,
       month(execution_date)::INTEGER AS execution_month,
       day(execution_date)::INTEGER AS execution_day
FROM seen_stock_items i
JOIN item_attributes USING (stock_item_id)
LEFT JOIN seen_suppliers USING (execution_date, supplier_id)
LEFT JOIN colors USING (execution_date, color_id)
LEFT JOIN packages USING (execution_date, unit_package_id)
WHERE i.batch_day >= i.first_batch
QUALIFY execution_date = max(execution_date) OVER (PARTITION BY stock_item_id)
