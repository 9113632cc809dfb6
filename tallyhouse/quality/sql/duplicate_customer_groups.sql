WITH RECURSIVE contacts AS (
    SELECT customer_id, 'phone ' || regexp_replace(phone_number, '[^0-9]', '', 'g') AS contact
    FROM latest_customers WHERE regexp_matches(phone_number, '[1-9]')
    UNION ALL
    SELECT customer_id, 'site ' || lower(trim(website_url, ' '))
    FROM latest_customers WHERE trim(website_url, ' ') <> ''
),
reached (customer_key, other) AS (
    SELECT customer_id, customer_id FROM latest_customers
    UNION
    SELECT customer_key, b.customer_id
    FROM reached JOIN contacts a ON a.customer_id = other JOIN contacts b USING (contact)
),
masters AS (SELECT customer_key, min(other) AS master_key FROM reached GROUP BY ALL)
SELECT customer_key, master_key, customer_name AS master_name, count(*) OVER (PARTITION BY master_key) AS group_size
FROM masters JOIN latest_customers ON customer_id = master_key
