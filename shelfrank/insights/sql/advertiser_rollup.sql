SELECT ['advertiser_week', 'advertiser', 'week', 'total'][grouping(advertiser_id, week) + 1]
           AS level,
       advertiser_id, week, count(*) AS events,
       count(*) FILTER (type = 'impression') AS impressions,
       count(*) FILTER (type = 'click') AS clicks,
       count(DISTINCT product_id) AS products,
       if(impressions = 0, 0, clicks / impressions) AS ctr
FROM (SELECT *, date_trunc('week', date)::DATE AS week FROM log_rows WHERE log = 'ads_views')
GROUP BY CUBE (advertiser_id, week)
