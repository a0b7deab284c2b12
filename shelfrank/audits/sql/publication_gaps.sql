WITH span AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM published
),
uncovered AS (
    SELECT model, advertiser_id, date FROM models, active, span
    EXCEPT
    SELECT model, advertiser_id, date FROM published_lists
)
SELECT model, advertiser_id, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS days
FROM (SELECT *,
             date - row_number() OVER (PARTITION BY model, advertiser_id ORDER BY date)::INT AS run
      FROM uncovered)
GROUP BY model, advertiser_id, run
