WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets, count(DISTINCT invoice_id) OVER () AS all_baskets
    FROM (SELECT DISTINCT invoice_id, stock_item_id AS item FROM invoice_lines WHERE quantity > 0)
    WHERE invoice_id IS NOT NULL AND item IS NOT NULL
)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) / a.all_baskets AS support,
       count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
       count(*) * a.all_baskets / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.invoice_id = b.invoice_id AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets, a.all_baskets
HAVING count(*) >= 3
