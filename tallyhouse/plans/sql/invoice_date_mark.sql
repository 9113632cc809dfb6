SELECT max(last_edited_when)::DATE AS high_water_date FROM invoices
