WITH priced AS (
    SELECT l.salesperson_person_id, quantity * s.unit_price::DECIMAL(38, 2) AS list_revenue,
           greatest(list_revenue - revenue, 0) AS discount,
           invoice_id IN (SELECT invoice_id FROM promoted_invoices WHERE promotion_key IS NOT NULL) AS is_covered
    FROM sales l ASOF JOIN landed_stock_items s ON s.stock_item_id = l.stock_item_id AND invoice_date >= batch_day
    WHERE quantity > 0
)
SELECT salesperson_person_id AS sales_person_key, count(*) AS line_count, sum(list_revenue) AS list_revenue,
       coalesce(sum(discount) FILTER (is_covered), 0) AS covered_discount,
       coalesce(sum(discount) FILTER (NOT is_covered), 0) AS uncovered_discount,
       count(*) FILTER (NOT is_covered AND discount > 0) AS uncovered_lines
FROM priced
WHERE priced.list_revenue IS NOT NULL
GROUP BY salesperson_person_id
