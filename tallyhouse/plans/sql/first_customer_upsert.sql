SELECT customer_id AS customer_key, customer_name, customer_category_name, buying_group_name,
       strftime(account_opened_date, '%Y%m%d')::INTEGER AS open_date_key, phone_number, fax_number, website_url,
       delivery_city, delivery_state_province, delivery_country,
       2024 AS execution_year, 7 AS execution_month, 1 AS execution_day
FROM described_customers
