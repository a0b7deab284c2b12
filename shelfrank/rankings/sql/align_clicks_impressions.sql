SELECT date, advertiser_id, product_id, clicks, impressions,
       coalesce(clicks / impressions, 0) AS ctr
FROM (SELECT date, advertiser_id, product_id, count(*) AS clicks
      FROM usable_rows WHERE type = 'click' GROUP BY ALL)
FULL JOIN (SELECT date, advertiser_id, product_id, count(*) AS impressions
           FROM usable_rows WHERE type = 'impression' GROUP BY ALL)
USING (date, advertiser_id, product_id)
