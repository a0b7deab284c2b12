WITH spelt AS (
    SELECT advertiser_id, translate(trim(advertiser_id, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain_id
    FROM (SELECT advertiser_id FROM log_rows UNION SELECT advertiser_id FROM active)
),
likely AS (
    SELECT plain_id, min(advertiser_id) AS likely_id
    FROM spelt SEMI JOIN active USING (advertiser_id) GROUP BY ALL
)
SELECT advertiser_id, count(*) FILTER (log = 'product_views') AS views,
       count(*) FILTER (log = 'ads_views') AS ad_events, max(logged_at) AS last_logged_at, likely_id
FROM log_rows ANTI JOIN active USING (advertiser_id)
JOIN spelt USING (advertiser_id) LEFT JOIN likely USING (plain_id)
GROUP BY ALL
