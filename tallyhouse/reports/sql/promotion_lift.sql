WITH deals AS (
    SELECT *, (end_date - start_date + 1)::INTEGER AS deal_days
    FROM latest_special_deals WHERE buying_group_id IS NOT NULL AND start_date <= end_date
)
SELECT special_deal_id AS promotion_key, d.buying_group_id, deal_days,
       coalesce(sum(quantity) FILTER (invoice_date >= start_date), 0)::BIGINT AS units,
       coalesce(sum(revenue) FILTER (invoice_date >= start_date), 0) AS net_revenue,
       coalesce(sum(quantity) FILTER (invoice_date < start_date), 0)::BIGINT AS baseline_units,
       coalesce(sum(revenue) FILTER (invoice_date < start_date), 0) AS baseline_revenue,
       CASE WHEN baseline_revenue > 0 THEN net_revenue::DOUBLE / baseline_revenue END AS revenue_ratio
FROM deals d
LEFT JOIN (SELECT * FROM sales JOIN latest_customers USING (customer_id)) s
    ON s.buying_group_id = d.buying_group_id AND invoice_date BETWEEN start_date - deal_days AND end_date
GROUP BY 1, 2, 3
