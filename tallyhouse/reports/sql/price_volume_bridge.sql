WITH products AS (
    SELECT stock_item_id AS product_key,
           coalesce(sum(quantity) FILTER (year(invoice_date) = 2023), 0)::BIGINT AS old_units,
           coalesce(sum(quantity) FILTER (year(invoice_date) = 2024), 0)::BIGINT AS new_units,
           coalesce(sum(revenue) FILTER (year(invoice_date) = 2023), 0) AS old_revenue,
           coalesce(sum(revenue) FILTER (year(invoice_date) = 2024), 0) AS new_revenue
    FROM sales
    WHERE stock_item_id IS NOT NULL AND quantity > 0 AND year(invoice_date) IN (2023, 2024) AND month(invoice_date) <= 6
    GROUP BY stock_item_id
),
in_cents AS (
    SELECT *, (new_units - old_units) * (old_revenue * 100)::HUGEINT AS cents,
           least(old_units, new_units) > 0 AS in_both
    FROM products
)
SELECT * EXCLUDE (cents, in_both),
       CASE WHEN in_both THEN (sign(cents) * ((2 * abs(cents) + old_units) // (2 * old_units)))::DECIMAL(36, 0) * 0.01
            ELSE 0 END AS volume_effect,
       CASE WHEN in_both THEN new_revenue - old_revenue - volume_effect ELSE 0 END AS price_effect,
       CASE WHEN in_both THEN 0 ELSE new_revenue - old_revenue END AS assortment_effect
FROM in_cents
