SELECT advertiser_id, product_id, type, date
FROM upload_records WHERE is_latest AND dataset = 'ads_views' AND status = 'ok'
