WITH RECURSIVE
-- The distinct rows of each lake table, with the day on which they landed.
landed_invoice_lines AS (
    SELECT DISTINCT *, make_date(ingestion_year, ingestion_month, ingestion_day) AS batch_day FROM invoice_lines
),
landed_invoices AS (
    SELECT DISTINCT *, make_date(ingestion_year, ingestion_month, ingestion_day) AS batch_day FROM invoices
),
landed_customers AS (
    SELECT DISTINCT *, make_date(ingestion_year, ingestion_month, ingestion_day) AS batch_day FROM customers
),
landed_stock_items AS (
    SELECT DISTINCT *, make_date(ingestion_year, ingestion_month, ingestion_day) AS batch_day FROM stock_items
),
landed_people AS (
    SELECT DISTINCT *, make_date(ingestion_year, ingestion_month, ingestion_day) AS batch_day FROM people
),
landed_suppliers AS (
    SELECT DISTINCT *, make_date(ingestion_year, ingestion_month, ingestion_day) AS batch_day FROM suppliers
),
landed_special_deals AS (
    SELECT DISTINCT *, make_date(ingestion_year, ingestion_month, ingestion_day) AS batch_day FROM special_deals
),
landed_cities AS (
    SELECT DISTINCT *, make_date(ingestion_year, ingestion_month, ingestion_day) AS batch_day FROM cities
),
landed_state_provinces AS (
    SELECT DISTINCT *, make_date(ingestion_year, ingestion_month, ingestion_day) AS batch_day FROM state_provinces
),
landed_countries AS (
    SELECT DISTINCT *, make_date(ingestion_year, ingestion_month, ingestion_day) AS batch_day FROM countries
),
landed_delivery_methods AS (
    SELECT DISTINCT *, make_date(ingestion_year, ingestion_month, ingestion_day) AS batch_day FROM delivery_methods
),
landed_code_lists AS (
    SELECT DISTINCT *, make_date(ingestion_year, ingestion_month, ingestion_day) AS batch_day FROM code_lists
),

-- Each id's row from its latest batch, without the ingestion columns.
latest_invoice_lines AS (
    SELECT * EXCLUDE (ingestion_year, ingestion_month, ingestion_day) FROM landed_invoice_lines
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY invoice_line_id)
),
latest_invoices AS (
    SELECT * EXCLUDE (ingestion_year, ingestion_month, ingestion_day) FROM landed_invoices
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY invoice_id)
),
latest_customers AS (
    SELECT * EXCLUDE (ingestion_year, ingestion_month, ingestion_day) FROM landed_customers
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY customer_id)
),
latest_stock_items AS (
    SELECT * EXCLUDE (ingestion_year, ingestion_month, ingestion_day) FROM landed_stock_items
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY stock_item_id)
),
latest_people AS (
    SELECT * EXCLUDE (ingestion_year, ingestion_month, ingestion_day) FROM landed_people
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY person_id)
),
latest_suppliers AS (
    SELECT * EXCLUDE (ingestion_year, ingestion_month, ingestion_day) FROM landed_suppliers
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY supplier_id)
),
latest_special_deals AS (
    SELECT * EXCLUDE (ingestion_year, ingestion_month, ingestion_day) FROM landed_special_deals
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY special_deal_id)
),
latest_cities AS (
    SELECT * EXCLUDE (ingestion_year, ingestion_month, ingestion_day) FROM landed_cities
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY city_id)
),
latest_state_provinces AS (
    SELECT * EXCLUDE (ingestion_year, ingestion_month, ingestion_day) FROM landed_state_provinces
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY state_province_id)
),
latest_countries AS (
    SELECT * EXCLUDE (ingestion_year, ingestion_month, ingestion_day) FROM landed_countries
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY country_id)
),
latest_delivery_methods AS (
    SELECT * EXCLUDE (ingestion_year, ingestion_month, ingestion_day) FROM landed_delivery_methods
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY delivery_method_id)
),
latest_code_lists AS (
    SELECT * EXCLUDE (ingestion_year, ingestion_month, ingestion_day) FROM landed_code_lists
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY list_name, code_id)
),

-- The two year-end runs, and each id's latest row as either of them sees it.
runs (execution_date, first_batch, last_batch) AS (
    VALUES (DATE '2024-01-01', DATE '0001-01-01', DATE '2023-12-31'),
           (DATE '2024-07-01', DATE '2024-01-01', DATE '9999-12-31')
),
seen_customers AS (
    SELECT * FROM runs JOIN landed_customers ON batch_day <= last_batch
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY execution_date, customer_id)
),
seen_stock_items AS (
    SELECT * FROM runs JOIN landed_stock_items ON batch_day <= last_batch
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY execution_date, stock_item_id)
),
seen_people AS (
    SELECT * FROM runs JOIN landed_people ON batch_day <= last_batch
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY execution_date, person_id)
),
seen_suppliers AS (
    SELECT * FROM runs JOIN landed_suppliers ON batch_day <= last_batch
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY execution_date, supplier_id)
),
seen_special_deals AS (
    SELECT * FROM runs JOIN landed_special_deals ON batch_day <= last_batch
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY execution_date, special_deal_id)
),
seen_cities AS (
    SELECT * FROM runs JOIN landed_cities ON batch_day <= last_batch
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY execution_date, city_id)
),
seen_state_provinces AS (
    SELECT * FROM runs JOIN landed_state_provinces ON batch_day <= last_batch
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY execution_date, state_province_id)
),
seen_countries AS (
    SELECT * FROM runs JOIN landed_countries ON batch_day <= last_batch
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY execution_date, country_id)
),
seen_code_lists AS (
    SELECT * FROM runs JOIN landed_code_lists ON batch_day <= last_batch
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY execution_date, list_name, code_id)
),

addresses AS (
    SELECT city_id AS delivery_city_id, city_name AS delivery_city,
           state_province_name AS delivery_state_province, country_name AS delivery_country
    FROM latest_cities JOIN latest_state_provinces USING (state_province_id) JOIN latest_countries USING (country_id)
),
described_customers AS (
    SELECT c.* EXCLUDE (batch_day, last_edited_when), a.* EXCLUDE (delivery_city_id),
           category.code_name AS customer_category_name, buyers.code_name AS buying_group_name
    FROM latest_customers c
    LEFT JOIN addresses a USING (delivery_city_id)
    LEFT JOIN latest_code_lists category
        ON category.list_name = 'customer_category' AND category.code_id = customer_category_id
    LEFT JOIN latest_code_lists buyers ON buyers.list_name = 'buying_group' AND buyers.code_id = buying_group_id
),
described_items AS (
    SELECT i.*, supplier_name, color.code_name AS color_name, package.code_name AS package_type_name
    FROM latest_stock_items i
    LEFT JOIN latest_suppliers USING (supplier_id)
    LEFT JOIN latest_code_lists color ON color.list_name = 'color' AND color.code_id = color_id
    LEFT JOIN latest_code_lists package ON package.list_name = 'package_type' AND package.code_id = unit_package_id
),
item_attributes AS (
    SELECT stock_item_id,
           json_extract_string(document, '$.CountryOfManufacture') AS manufacturer,
           CASE WHEN json_type(document, '$.Tags') = 'ARRAY' THEN
               [json_extract_string(t, '$') FOR t IN json_extract(document, '$.Tags[*]') IF json_type(t) = 'VARCHAR']
           END AS tag_list
    FROM (
        SELECT stock_item_id, CASE WHEN json_valid(custom_fields) THEN custom_fields END AS document
        FROM latest_stock_items
    )
),
promoted_invoices AS (
    SELECT i.*, c.buying_group_id, (
        SELECT special_deal_id FROM latest_special_deals d
        WHERE d.buying_group_id = c.buying_group_id AND i.invoice_date BETWEEN start_date AND end_date
        ORDER BY start_date DESC, special_deal_id DESC LIMIT 1
    ) AS promotion_key
    FROM latest_invoices i LEFT JOIN latest_customers c USING (customer_id)
),
measured_lines AS (
    SELECT invoice_line_id, quantity,
           l.unit_price AS net_unit_price,
           s.unit_price AS regular_unit_price,
           s.unit_price::DECIMAL(38, 2) - l.unit_price AS discount_unit_price,
           l.unit_price - line_profit::DOUBLE / nullif(quantity, 0) AS unit_cost,
           line_profit::DOUBLE / nullif(quantity, 0) AS unit_profit,
           extended_price AS gross_revenue,
           quantity * l.unit_price::DECIMAL(38, 2) AS net_revenue,
           CASE WHEN quantity <> 0 THEN net_revenue - line_profit END AS cost_amount,
           gross_revenue - cost_amount AS gross_profit,
           net_revenue - cost_amount AS net_profit
    FROM latest_invoice_lines l LEFT JOIN latest_stock_items s USING (stock_item_id)
),

-- The lines whose invoice exists, and the sales among them.
invoiced_lines AS (
    SELECT l.* EXCLUDE (batch_day, last_edited_when), customer_id, delivery_method_id, salesperson_person_id,
           invoice_date, strftime(invoice_date, '%Y%m%d')::INTEGER AS date_key,
           greatest(l.batch_day, i.batch_day) AS load_date, quantity * unit_price::DECIMAL(38, 2) AS revenue
    FROM latest_invoice_lines l JOIN latest_invoices i USING (invoice_id)
),
sales AS (
    SELECT * FROM invoiced_lines WHERE unit_price IS NOT NULL AND quantity <> 0 AND invoice_date IS NOT NULL
)
