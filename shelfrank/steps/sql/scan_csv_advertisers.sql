SELECT DISTINCT advertiser_id FROM upload_records
WHERE is_latest AND dataset = 'advertiser_ids' AND status = 'ok' AND advertiser_id IS NOT NULL
