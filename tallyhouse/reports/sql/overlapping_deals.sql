WITH shared_periods AS (
    SELECT a.special_deal_id AS deal_a, b.special_deal_id AS deal_b, buying_group_id,
           greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end,
           CASE WHEN a.start_date > b.start_date THEN deal_a ELSE deal_b END AS winning_deal
    FROM latest_special_deals a JOIN latest_special_deals b USING (buying_group_id)
    WHERE deal_a < deal_b AND a.start_date <= a.end_date AND b.start_date <= b.end_date AND overlap_start <= overlap_end
)
SELECT o.*, count(revenue) AS line_count, coalesce(sum(revenue), 0) AS net_revenue
FROM shared_periods o
LEFT JOIN (SELECT * FROM sales JOIN latest_customers USING (customer_id)) s
    ON s.buying_group_id = o.buying_group_id AND invoice_date BETWEEN overlap_start AND overlap_end
GROUP BY ALL
