WITH documents_of_rows AS (
    SELECT 'customers' AS table_name, customer_id AS entity_id, batch_day, to_json(t) AS fields FROM landed_customers t
    UNION ALL SELECT 'stock_items', stock_item_id, batch_day, to_json(t) FROM landed_stock_items t
    UNION ALL SELECT 'people', person_id, batch_day, to_json(t) FROM landed_people t
    UNION ALL SELECT 'suppliers', supplier_id, batch_day, to_json(t) FROM landed_suppliers t
),
compared AS (
    SELECT table_name, entity_id,
           CASE WHEN o.fields IS NULL THEN 'added'
                WHEN n.fields IS NULL THEN 'deleted'
                ELSE 'changed' END AS change_type,
           [
               field FOR field IN list_sort(json_keys(o.fields))
               IF field NOT LIKE 'ingestion_%' AND field NOT IN ('last_edited_when', 'batch_day')
                   AND json_extract_string(o.fields, field) IS DISTINCT FROM json_extract_string(n.fields, field)
           ] AS differing
    FROM (FROM documents_of_rows WHERE batch_day = DATE '2023-01-01') o
    FULL JOIN (FROM documents_of_rows WHERE batch_day = DATE '2023-10-02') n USING (table_name, entity_id)
)
SELECT table_name, entity_id, change_type,
       CASE WHEN change_type = 'changed' THEN array_to_string(differing, ',') END AS changed_columns
FROM compared
WHERE change_type <> 'changed' OR len(differing) > 0
