SELECT advertiser_id, date, count(DISTINCT [product_id]) AS set_size FROM published GROUP BY ALL
