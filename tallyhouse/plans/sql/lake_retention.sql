SELECT stock_item_id, batch_day, stock_item_name, supplier_id, unit_price
FROM landed_stock_items
QUALIFY ingestion_year >= 2024 OR batch_day = max(batch_day) OVER (PARTITION BY stock_item_id, ingestion_year >= 2024)
