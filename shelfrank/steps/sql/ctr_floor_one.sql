SELECT advertiser_id, product_id, date, clicks / greatest(impressions, 1) AS ctr FROM ad_counts
