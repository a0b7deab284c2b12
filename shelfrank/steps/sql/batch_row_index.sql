SELECT row_number() OVER (
           PARTITION BY date ORDER BY advertiser_id, "count" DESC, product_id) - 1 AS "index",
       advertiser_id, product_id, "count", date
FROM top_product_df
