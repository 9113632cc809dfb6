WITH bridge AS (
    SELECT *, count(*) OVER (PARTITION BY stock_item_id) AS tag_count
    FROM (SELECT DISTINCT stock_item_id, lower(trim(unnest(tag_list), ' ')) AS tag FROM item_attributes)
    WHERE tag <> ''
)
SELECT tag, count(DISTINCT stock_item_id) AS product_count, sum(revenue) AS net_revenue,
       sum(revenue::DOUBLE / coalesce(tag_count, 1)) AS allocated_revenue
FROM sales LEFT JOIN bridge USING (stock_item_id)
GROUP BY tag
