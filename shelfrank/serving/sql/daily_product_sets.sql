SELECT advertiser_id, date,
       coalesce(list(DISTINCT product_id ORDER BY product_id) FILTER (product_id IS NOT NULL), [])
           AS products,
       count(DISTINCT product_id) + bool_or(product_id IS NULL)::INT AS set_size
FROM published GROUP BY ALL
