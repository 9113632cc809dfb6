WITH objects AS (
    SELECT stock_item_id, custom_fields,
           CASE WHEN json_valid(custom_fields) THEN
               CASE WHEN json_type(custom_fields) = 'OBJECT' THEN custom_fields END
           END AS document
    FROM latest_stock_items
),
typed AS (
    SELECT stock_item_id, m.key AS json_key,
           CASE WHEN m.type = 'VARCHAR' THEN 'string'
                WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(m.type) END AS value_type
    FROM objects, json_each(document) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY stock_item_id, m.key)
    UNION ALL
    SELECT stock_item_id, NULL,
           CASE WHEN custom_fields IS NULL THEN 'absent' WHEN document IS NULL THEN 'malformed' ELSE 'empty' END
    FROM objects WHERE document IS NULL OR len(json_keys(document)) = 0
)
SELECT json_key, value_type, count(*) AS item_count, min(stock_item_id) AS first_item_id FROM typed GROUP BY ALL
