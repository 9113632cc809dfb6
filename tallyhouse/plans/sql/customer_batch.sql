SELECT *, make_date(ingestion_year, ingestion_month, ingestion_day) AS batch_day
FROM customers
WHERE batch_day = DATE '2023-10-02'
