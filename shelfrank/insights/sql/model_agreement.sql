SELECT advertiser_id, count(*) FILTER (len(listed_by) = 2) AS shared,
       count(*) FILTER (listed_by = ['top_product_df']) AS views_only,
       count(*) FILTER (listed_by = ['top_ctr_df']) AS ctr_only,
       shared / count(*) AS agreement
FROM (SELECT advertiser_id, date, product_id, list(model) AS listed_by
      FROM published_lists WHERE date >= DATE '2024-04-25' GROUP BY ALL)
GROUP BY advertiser_id
