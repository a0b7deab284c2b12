SELECT advertiser_id, product_id, date, views AS "count", position FROM view_lists
