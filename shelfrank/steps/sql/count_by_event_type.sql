SELECT date, advertiser_id, product_id, count(*) AS "count"
FROM log_rows
WHERE type = 'click' AND date IS NOT NULL AND advertiser_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
