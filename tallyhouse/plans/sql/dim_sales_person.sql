SELECT person_id AS sales_person_key, full_name, preferred_name, search_name,
       is_system_user <> 0 AS is_system_user, is_employee <> 0 AS is_employee,
       is_salesperson <> 0 AS is_sales_person, phone_number, fax_number, email_address,
       year(execution_date)::INTEGER AS execution_year,
       month(execution_date)::INTEGER AS execution_month,
       day(execution_date)::INTEGER AS execution_day
FROM seen_people
WHERE batch_day >= first_batch
QUALIFY execution_date = max(execution_date) OVER (PARTITION BY person_id)
