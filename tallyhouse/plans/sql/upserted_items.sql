SELECT * EXCLUDE (batch_day) FROM latest_stock_items
