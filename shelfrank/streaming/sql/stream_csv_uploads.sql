SELECT dataset, date, advertiser_id, count(*) AS events, count(DISTINCT file_name) AS files
FROM upload_records
WHERE is_latest AND dataset IN ('ads_views', 'product_views') AND status = 'ok'
  AND date IS NOT NULL AND advertiser_id IS NOT NULL
GROUP BY ALL
