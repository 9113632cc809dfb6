SELECT customer_id, delivery_city_id, delivery_city, delivery_state_province, delivery_country
FROM described_customers
