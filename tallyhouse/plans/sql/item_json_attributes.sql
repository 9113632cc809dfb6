SELECT stock_item_id, custom_fields, manufacturer,
       CASE WHEN tag_list IS NOT NULL THEN coalesce(array_to_string(tag_list, '|'), '') END AS tags
FROM latest_stock_items JOIN item_attributes USING (stock_item_id)
