WITH cells (table_name, column_name, cell) AS (
    SELECT 'invoice_lines', column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM invoice_lines) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'invoices', column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM invoices) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers', column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stock_items', column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stock_items) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT *, count(*) AS copies, column_name IN (
        'comments', 'customer_name', 'phone_number', 'fax_number', 'website_url',
        'stock_item_name', 'brand', 'item_size', 'barcode', 'tags', 'custom_fields'
    ) AS is_text
    FROM cells WHERE column_name NOT LIKE 'ingestion_%' GROUP BY ALL
)
SELECT table_name, column_name, sum(copies)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_count,
       CASE WHEN is_text THEN coalesce(sum(copies) FILTER (cell = ''), 0)::BIGINT END AS empty_count,
       CASE WHEN is_text THEN max(length(cell))::INTEGER END AS max_length
FROM counted
GROUP BY table_name, column_name, is_text
