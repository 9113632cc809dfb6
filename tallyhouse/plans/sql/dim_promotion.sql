SELECT special_deal_id AS promotion_key, deal_description AS promotion_description,
       start_date, end_date, discount_amount, discount_percentage,
       year(execution_date)::INTEGER AS execution_year,
       month(execution_date)::INTEGER AS execution_month,
       day(execution_date)::INTEGER AS execution_day
FROM seen_special_deals
WHERE batch_day >= first_batch
QUALIFY execution_date = max(execution_date) OVER (PARTITION BY special_deal_id)
