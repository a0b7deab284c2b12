SELECT date, advertiser_id, product_id,
       count(*) FILTER (log = 'product_views') AS views,
       count(*) FILTER (type = 'impression') AS impressions,
       count(*) FILTER (type = 'click') AS clicks,
       max(date_trunc('week', logged_at))::DATE AS last_batch
FROM log_rows
WHERE date IS NOT NULL AND advertiser_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
