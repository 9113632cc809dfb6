SELECT stock_item_id AS product_key, count(*) AS line_count, count(DISTINCT unit_price) AS price_count,
       regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
       regr_intercept(ln(quantity), ln(unit_price)) AS intercept,
       pow(corr(ln(quantity), ln(unit_price)), 2) AS r_squared
FROM latest_invoice_lines
WHERE stock_item_id IS NOT NULL AND quantity > 0 AND unit_price > 0
GROUP BY stock_item_id
HAVING line_count >= 30 AND price_count >= 2 AND count(DISTINCT quantity) >= 2
