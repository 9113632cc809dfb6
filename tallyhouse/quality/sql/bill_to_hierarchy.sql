WITH RECURSIVE families (customer_id, root_key, root_name, depth) AS (
    SELECT customer_id, customer_id, customer_name, 0 FROM latest_customers
    WHERE bill_to_customer_id IS NULL OR bill_to_customer_id = customer_id
        OR bill_to_customer_id NOT IN (SELECT customer_id FROM customers)
    UNION ALL
    SELECT c.customer_id, root_key, root_name, depth + 1
    FROM families f JOIN latest_customers c ON c.bill_to_customer_id = f.customer_id AND c.customer_id <> f.customer_id
)
SELECT customer_id AS customer_key, root_key, root_name, depth,
       nullif(count(root_key) OVER (PARTITION BY root_key), 0) AS family_size, root_key IS NULL AS in_loop
FROM latest_customers LEFT JOIN families USING (customer_id)
