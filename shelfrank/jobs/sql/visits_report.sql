SELECT advertiser_id, product_id, date, count(*) AS "count"
FROM log_rows WHERE log = 'product_views' GROUP BY ALL
