SELECT stock_item_id, batch_day, count(*) OVER item AS batch_count,
       stock_item_name, supplier_id, barcode, unit_price, custom_fields
FROM landed_stock_items
WHERE batch_day <= DATE '2024-02-29'
WINDOW item AS (PARTITION BY stock_item_id)
QUALIFY batch_day = max(batch_day) OVER item
