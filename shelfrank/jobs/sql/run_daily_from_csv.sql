WITH sound AS (
    SELECT * FROM upload_records WHERE is_latest AND status = 'ok'
),
used AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS seq
    FROM sound
    WHERE date = DATE '2024-05-29' AND product_id IS NOT NULL
      AND advertiser_id IN (SELECT advertiser_id FROM sound WHERE dataset = 'advertiser_ids')
),
scored AS (
    SELECT 'top_product_df' AS model, advertiser_id, product_id, date,
           count(*)::DOUBLE AS score, 0 AS first_seen
    FROM used WHERE dataset = 'product_views' GROUP BY advertiser_id, product_id, date
    UNION ALL
    SELECT 'top_ctr_df', advertiser_id, product_id, date,
           count(*) FILTER (type = 'click') / greatest(count(*) FILTER (type = 'impression'), 1),
           min(seq)
    FROM used WHERE dataset = 'ads_views' GROUP BY advertiser_id, product_id, date
)
SELECT model, advertiser_id, product_id, date, score FROM scored
QUALIFY row_number() OVER (
    PARTITION BY model, advertiser_id ORDER BY score DESC, first_seen, product_id) <= 20
