SELECT date, advertiser_id, product_id, seq, type, logged_at
FROM active_rows
WHERE log = 'ads_views' AND date IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY date, advertiser_id, product_id)
