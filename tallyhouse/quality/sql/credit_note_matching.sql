WITH purchase_days AS (
    SELECT customer_id, stock_item_id, invoice_date AS purchase_date,
           sum(quantity)::BIGINT AS purchase_units, max(unit_price) AS purchase_price
    FROM sales WHERE quantity > 0 GROUP BY ALL
)
SELECT invoice_line_id, c.customer_id, c.stock_item_id, invoice_date, -quantity::BIGINT AS units, unit_price,
       purchase_date, purchase_units, purchase_price,
       sum(-quantity::BIGINT) OVER (
           PARTITION BY c.customer_id, c.stock_item_id, purchase_date ORDER BY invoice_date, invoice_line_id
       )::BIGINT AS credited_units,
       CASE WHEN purchase_date IS NULL THEN 'no_purchase'
            WHEN credited_units > purchase_units THEN 'more_than_bought'
            WHEN unit_price > purchase_price THEN 'above_price'
            ELSE 'matched' END AS finding
FROM sales c
ASOF LEFT JOIN purchase_days p
    ON p.customer_id = c.customer_id AND p.stock_item_id = c.stock_item_id AND invoice_date >= purchase_date
WHERE quantity < 0 AND c.customer_id IS NOT NULL AND c.stock_item_id IS NOT NULL
