WITH alphabet AS (
    SELECT 'abcdefghijklmnopqrstuvwxyz' AS small, upper(small) AS capital
),
spellings AS (
    SELECT translate(trim(advertiser_id, ' '), small, capital) AS folded,
           min(advertiser_id) AS listed_id
    FROM active, alphabet GROUP BY ALL HAVING count(*) = 1
),
mended AS (
    SELECT log, seq, product_id, date_text, logged_at,
           coalesce(listed_id, advertiser_id) AS mended_id,
           CASE translate(trim(type, ' '), small, capital)
               WHEN 'CLICK' THEN 'click' WHEN 'IMPRESSION' THEN 'impression' ELSE type
           END AS mended_type,
           mended_id IS DISTINCT FROM advertiser_id OR mended_type IS DISTINCT FROM type AS repaired
    FROM log_rows CROSS JOIN alphabet
    LEFT JOIN spellings ON folded = translate(trim(advertiser_id, ' '), small, capital)
)
SELECT log, seq, mended_id AS advertiser_id, product_id, mended_type AS type, date_text AS date,
       logged_at, repaired, if(log = 'ads_views', count(*) OVER same_event, 1) AS copies
FROM mended
WINDOW same_event AS (PARTITION BY log, mended_id, product_id, mended_type, date_text, logged_at)
QUALIFY log = 'product_views' OR seq = min(seq) OVER same_event
