SELECT *, clicks / greatest(impressions, 1) AS ctr,
       views / nullif(sum(views) OVER advertiser, 0) AS view_share,
       impressions / nullif(sum(impressions) OVER advertiser, 0) AS impression_share
FROM (SELECT advertiser_id, product_id, count(*) FILTER (log = 'product_views') AS views,
             count(*) FILTER (type = 'impression') AS impressions,
             count(*) FILTER (type = 'click') AS clicks
      FROM usable_rows GROUP BY ALL)
WINDOW advertiser AS (PARTITION BY advertiser_id)
