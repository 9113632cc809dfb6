SELECT person_id, is_system_user <> 0 AS is_system_user, is_employee <> 0 AS is_employee,
       is_salesperson <> 0 AS is_salesperson
FROM latest_people
