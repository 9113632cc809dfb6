SELECT person_id,
       CASE WHEN batch_day < DATE '2024-01-01' THEN 'UNCHANGE'
            WHEN person_id IN (SELECT person_id FROM people WHERE ingestion_year < 2024) THEN 'UPDATE'
            ELSE 'INSERT' END AS action,
       * EXCLUDE (person_id, batch_day)
FROM latest_people
