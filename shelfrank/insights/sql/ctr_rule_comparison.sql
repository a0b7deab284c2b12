SELECT date, advertiser_id, count(f.position) AS floor_size, count(z.position) AS zero_size,
       count(f.position + z.position) AS shared,
       count(*) FILTER (f.clicks > 0 AND f.impressions = 0) AS unshown,
       count(*) FILTER (f.position = 1 AND z.position = 1) > 0 AS same_leader
FROM ctr_lists AS f FULL JOIN zero_rule_lists AS z USING (date, advertiser_id, product_id)
GROUP BY ALL
