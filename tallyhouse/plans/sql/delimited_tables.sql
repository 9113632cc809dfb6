SELECT stock_item_id AS product_key, stock_item_name AS product_name, supplier_name,
       brand, item_size, barcode, tax_rate, unit_price
FROM described_items
