SELECT date, advertiser_id, product_id, views AS "count", position FROM view_lists
