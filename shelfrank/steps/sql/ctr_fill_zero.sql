SELECT advertiser_id, product_id, date, if(impressions = 0, 0, clicks / impressions) AS ctr
FROM ad_counts WHERE clicks + impressions > 0
