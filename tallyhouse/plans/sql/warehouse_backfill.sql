WITH known_lines AS (
    SELECT l.*, c.buying_group_id, s.unit_price AS list_price
    FROM invoiced_lines l
    ASOF LEFT JOIN landed_customers c ON c.customer_id = l.customer_id AND load_date >= c.batch_day
    ASOF LEFT JOIN landed_stock_items s ON s.stock_item_id = l.stock_item_id AND load_date >= s.batch_day
),
known_deals AS (
    SELECT * FROM (SELECT DISTINCT load_date FROM invoiced_lines) JOIN landed_special_deals ON batch_day <= load_date
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY load_date, special_deal_id)
)
SELECT invoice_line_id, l.load_date, date_key, special_deal_id AS promotion_key, list_price AS regular_unit_price,
       list_price::DECIMAL(38, 2) - unit_price AS discount_unit_price, revenue AS net_revenue
FROM known_lines l
LEFT JOIN known_deals d
    ON d.load_date = l.load_date AND d.buying_group_id = l.buying_group_id
    AND invoice_date BETWEEN start_date AND end_date
QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY start_date DESC, special_deal_id DESC) = 1
