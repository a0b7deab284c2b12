SELECT *, row_number() OVER (
    PARTITION BY date, advertiser_id ORDER BY views DESC, product_id)::INT AS position
FROM (SELECT ends::DATE AS date, advertiser_id, product_id, sum(views)::BIGINT AS views
      FROM generate_series(DATE '2024-05-07', DATE '2024-05-28', INTERVAL 1 DAY) AS windows(ends)
      JOIN view_counts ON view_counts.date BETWEEN ends::DATE - 6 AND ends::DATE
      GROUP BY ALL)
QUALIFY position <= 20
