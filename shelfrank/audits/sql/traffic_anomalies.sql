WITH daily AS (
    SELECT advertiser_id, date, coalesce(sum(views), 0)::BIGINT AS views
    FROM (SELECT advertiser_id, day::DATE AS date
          FROM active,
               generate_series(DATE '2024-05-01', DATE '2024-05-28', INTERVAL 1 DAY) AS days(day))
    LEFT JOIN view_counts USING (advertiser_id, date)
    GROUP BY ALL
)
SELECT *, if(views > baseline, 'spike', 'drop') AS kind
FROM (SELECT *, median(views) OVER (PARTITION BY advertiser_id ORDER BY date
                                    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)::BIGINT AS baseline
      FROM daily)
WHERE date >= DATE '2024-05-08' AND (views - baseline) * (views - baseline) > 9 * (baseline + 1)
