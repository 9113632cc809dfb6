SELECT *, make_date(ingestion_year, ingestion_month, ingestion_day) AS batch_day FROM customers
