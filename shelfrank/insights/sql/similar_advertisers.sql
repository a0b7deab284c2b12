WITH catalogs AS (
    SELECT *, count(*) OVER (PARTITION BY advertiser_id) AS size
    FROM (SELECT DISTINCT advertiser_id, product_id
          FROM active_rows WHERE log = 'product_views' AND product_id IS NOT NULL)
),
pairs AS (
    SELECT a.advertiser_id, b.advertiser_id AS other_id, count(*) AS shared,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM catalogs AS a JOIN catalogs AS b USING (product_id)
    WHERE a.advertiser_id <> b.advertiser_id
    GROUP BY a.advertiser_id, b.advertiser_id, a.size, b.size
)
SELECT *, row_number() OVER (
    PARTITION BY advertiser_id ORDER BY similarity DESC, other_id)::INT AS position
FROM pairs QUALIFY position <= 20
