WITH seen_addresses AS (
    SELECT execution_date, city_id AS delivery_city_id, city_name, state_province_name, country_name
    FROM seen_cities
    JOIN seen_state_provinces USING (execution_date, state_province_id)
    JOIN seen_countries USING (execution_date, country_id)
),
categories AS (
    SELECT execution_date, code_id AS customer_category_id, code_name AS customer_category_name
    FROM seen_code_lists WHERE list_name = 'customer_category'
),
buying_groups AS (
    SELECT execution_date, code_id AS buying_group_id, code_name AS buying_group_name
    FROM seen_code_lists WHERE list_name = 'buying_group'
)
SELECT customer_id AS customer_key, customer_name, customer_category_name, buying_group_name,
       strftime(account_opened_date, '%Y%m%d')::INTEGER AS open_date_key, phone_number, fax_number, website_url,
       city_name AS delivery_city, state_province_name AS delivery_state_province,
       country_name AS delivery_country,
       year(execution_date)::INTEGER AS execution_year,
       month(execution_date)::INTEGER AS execution_month,
       day(execution_date)::INTEGER AS execution_day
FROM seen_customers c
LEFT JOIN seen_addresses USING (execution_date, delivery_city_id)
LEFT JOIN categories USING (execution_date, customer_category_id)
LEFT JOIN buying_groups USING (execution_date, buying_group_id)
WHERE batch_day >= first_batch
QUALIFY execution_date = max(execution_date) OVER (PARTITION BY customer_id)
