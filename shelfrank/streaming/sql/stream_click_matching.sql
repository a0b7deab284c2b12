SELECT c.seq AS click_seq, c.advertiser_id, c.product_id, i.seq AS impression_seq,
       (epoch_us(c.logged_at) - epoch_us(i.logged_at)) // 1000000 AS delay_seconds
FROM (SELECT * FROM ads_views WHERE type = 'click') AS c
LEFT JOIN (SELECT * FROM ads_views WHERE type = 'impression') AS i
       ON i.advertiser_id = c.advertiser_id AND i.product_id = c.product_id
      AND i.logged_at BETWEEN c.logged_at - INTERVAL 30 MINUTE AND c.logged_at
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY i.logged_at DESC, i.seq DESC) = 1
