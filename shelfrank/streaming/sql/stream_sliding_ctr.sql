SELECT advertiser_id,
       time_bucket(INTERVAL 6 HOUR, logged_at) - steps_back * INTERVAL 6 HOUR AS window_start,
       count(*) FILTER (type = 'impression') AS impressions,
       count(*) FILTER (type = 'click') AS clicks,
       clicks / greatest(impressions, 1) AS ctr
FROM active_rows, range(4) AS steps(steps_back)
WHERE type IN ('click', 'impression')
GROUP BY advertiser_id, window_start
