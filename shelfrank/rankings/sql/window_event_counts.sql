SELECT seq, advertiser_id, product_id, type, date, impressions, clicks,
       clicks / greatest(impressions, 1) AS ctr
FROM active_rows LEFT JOIN ad_counts USING (date, advertiser_id, product_id)
WHERE log = 'ads_views' AND date IS NOT NULL
