SELECT stock_item_id, supplier_id, color_id, unit_package_id, supplier_name, color_name, package_type_name
FROM described_items
