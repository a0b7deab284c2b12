WITH marked AS (
    SELECT *, logged_at > lag(logged_at) OVER (
        PARTITION BY advertiser_id, product_id ORDER BY logged_at) + INTERVAL 60 SECOND AS starts
    FROM ads_views WHERE type = 'click' AND advertiser_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT advertiser_id, product_id, min(logged_at) AS first_at, max(logged_at) AS last_at,
       count(*) AS clicks
FROM (SELECT *, count(*) FILTER (starts) OVER (
          PARTITION BY advertiser_id, product_id ORDER BY logged_at) AS run
      FROM marked)
GROUP BY advertiser_id, product_id, run HAVING count(*) >= 5
