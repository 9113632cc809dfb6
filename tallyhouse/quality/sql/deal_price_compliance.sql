WITH deals_as_known AS (
    SELECT i.invoice_id, i.invoice_date, c.buying_group_id AS own_group, d.*
    FROM latest_invoices i
    ASOF JOIN landed_customers c ON c.customer_id = i.customer_id AND i.invoice_date >= c.batch_day
    JOIN landed_special_deals d ON d.batch_day <= i.invoice_date
    QUALIFY d.batch_day = max(d.batch_day) OVER (PARTITION BY invoice_id, special_deal_id)
), winners AS (
    SELECT invoice_id, special_deal_id AS promotion_key, discount_amount, discount_percentage
    FROM deals_as_known
    WHERE buying_group_id = own_group AND invoice_date BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY start_date DESC, special_deal_id DESC) = 1
), charged AS (
    SELECT promotion_key, revenue,
           quantity * greatest(
               CASE WHEN discount_amount IS NOT NULL THEN s.unit_price - discount_amount
                    ELSE round(s.unit_price::DECIMAL(38, 2) * (100 - coalesce(discount_percentage, 0)) * 0.01, 2) END,
               0
           )::DECIMAL(38, 2) AS due
    FROM sales l
    ASOF JOIN landed_stock_items s ON s.stock_item_id = l.stock_item_id AND l.invoice_date >= s.batch_day
    JOIN winners USING (invoice_id)
    WHERE quantity > 0 AND s.unit_price IS NOT NULL
)
SELECT promotion_key, count(*) AS line_count,
       count(*) FILTER (revenue > due) AS overcharged_lines,
       coalesce(sum(revenue - due) FILTER (revenue > due), 0) AS overcharge,
       count(*) FILTER (revenue < due) AS undercharged_lines,
       coalesce(sum(due - revenue) FILTER (revenue < due), 0) AS undercharge
FROM charged
GROUP BY promotion_key
