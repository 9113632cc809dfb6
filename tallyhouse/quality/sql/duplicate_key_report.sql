WITH whole_rows (table_name, id, whole_row) AS (
    SELECT 'invoice_lines', concat_ws('/', invoice_line_id), to_json(t) FROM invoice_lines t
    UNION ALL SELECT 'invoices', concat_ws('/', invoice_id), to_json(t) FROM invoices t
    UNION ALL SELECT 'customers', concat_ws('/', customer_id), to_json(t) FROM customers t
    UNION ALL SELECT 'stock_items', concat_ws('/', stock_item_id), to_json(t) FROM stock_items t
    UNION ALL SELECT 'people', concat_ws('/', person_id), to_json(t) FROM people t
    UNION ALL SELECT 'suppliers', concat_ws('/', supplier_id), to_json(t) FROM suppliers t
    UNION ALL SELECT 'special_deals', concat_ws('/', special_deal_id), to_json(t) FROM special_deals t
    UNION ALL SELECT 'cities', concat_ws('/', city_id), to_json(t) FROM cities t
    UNION ALL SELECT 'state_provinces', concat_ws('/', state_province_id), to_json(t) FROM state_provinces t
    UNION ALL SELECT 'countries', concat_ws('/', country_id), to_json(t) FROM countries t
    UNION ALL SELECT 'delivery_methods', concat_ws('/', delivery_method_id), to_json(t) FROM delivery_methods t
    UNION ALL SELECT 'code_lists', concat_ws('/', list_name, code_id), to_json(t) FROM code_lists t
),
ids AS (SELECT table_name, id, count(*) AS copies, count(DISTINCT whole_row) AS versions FROM whole_rows GROUP BY ALL),
table_names AS (
    SELECT unnest([
        'invoice_lines', 'invoices', 'customers', 'stock_items', 'people', 'suppliers', 'special_deals',
        'cities', 'state_provinces', 'countries', 'delivery_methods', 'code_lists'
    ]) AS table_name
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(id) AS id_count,
       coalesce(sum(copies - versions), 0)::BIGINT AS repeated_rows,
       coalesce(sum(versions - 1), 0)::BIGINT AS superseded_rows,
       count(*) FILTER (copies > 1) AS multi_row_ids, coalesce(max(copies), 0) AS max_rows_per_id
FROM table_names LEFT JOIN ids USING (table_name)
GROUP BY table_name
