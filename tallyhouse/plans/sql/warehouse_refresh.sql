WITH ids AS (
    SELECT 'dim_customer' AS table_name, customer_id AS id, batch_day FROM latest_customers
    UNION ALL SELECT 'dim_sales_person', person_id, batch_day FROM latest_people
    UNION ALL SELECT 'dim_promotion', special_deal_id, batch_day FROM latest_special_deals
    UNION ALL SELECT 'dim_product', stock_item_id, batch_day FROM latest_stock_items
),
stored AS (
    SELECT table_name, id, NULL AS revenue,
           CASE WHEN batch_day <= DATE '2023-10-01' THEN 20231001
                WHEN batch_day = DATE '2023-10-02' THEN 20231003
                ELSE 20240701 END AS partition_key
    FROM ids
    UNION ALL SELECT 'dim_delivery_method', delivery_method_id, NULL, 20240701 FROM latest_delivery_methods
    UNION ALL SELECT 'fact_sales', invoice_id, revenue, coalesce(date_key, 0) FROM invoiced_lines
)
SELECT table_name, partition_key, count(*) AS row_count, min(id) AS min_key, max(id) AS max_key,
       sum(revenue) AS net_revenue
FROM stored
GROUP BY ALL
