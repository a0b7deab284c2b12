SELECT *, row_number() OVER (
    PARTITION BY advertiser_id ORDER BY gain DESC, product_id)::INT AS position
FROM (SELECT advertiser_id, product_id,
             count(*) FILTER (date BETWEEN DATE '2024-05-22' AND DATE '2024-05-28') AS recent,
             count(*) FILTER (date BETWEEN DATE '2024-05-15' AND DATE '2024-05-21') AS earlier,
             recent - earlier AS gain,
             count(*) FILTER (date < DATE '2024-05-22') = 0 AS is_new
      FROM usable_rows WHERE log = 'product_views' GROUP BY advertiser_id, product_id)
WHERE gain > 0 QUALIFY position <= 20
