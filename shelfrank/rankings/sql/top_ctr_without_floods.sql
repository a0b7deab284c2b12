WITH click_runs AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 SECOND)
              OVER (PARTITION BY advertiser_id, product_id ORDER BY logged_at) AS run
    FROM (SELECT *, logged_at - lag(logged_at)
                    OVER (PARTITION BY advertiser_id, product_id ORDER BY logged_at) AS pause
          FROM ads_views WHERE type = 'click')
),
flood_clicks AS (
    SELECT seq FROM click_runs
    QUALIFY count(*) OVER (PARTITION BY advertiser_id, product_id, run) >= 5
)
SELECT advertiser_id, product_id, date, impressions, clicks,
       clicks / greatest(impressions, 1) AS ctr,
       row_number() OVER (
           PARTITION BY date, advertiser_id ORDER BY ctr DESC, first_seen)::INT AS position
FROM (SELECT advertiser_id, product_id, date, min(seq) AS first_seen,
             count(*) FILTER (type = 'impression') AS impressions,
             count(*) FILTER (type = 'click') AS clicks
      FROM usable_rows ANTI JOIN flood_clicks USING (seq)
      WHERE log = 'ads_views' GROUP BY ALL)
QUALIFY position <= 20
