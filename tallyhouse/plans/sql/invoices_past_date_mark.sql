SELECT * EXCLUDE (batch_day)
FROM latest_invoices
WHERE coalesce(
    last_edited_when::DATE > (SELECT max(last_edited_when)::DATE FROM invoices WHERE ingestion_year < 2024), true
)
