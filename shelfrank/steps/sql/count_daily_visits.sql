SELECT date, advertiser_id, product_id, count(*) AS views
FROM log_rows WHERE log = 'product_views' GROUP BY ALL
