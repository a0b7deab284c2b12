SELECT model, advertiser_id, product_id, min(date) AS first_date, max(date) AS last_date,
       (max(date) - min(date) + 1)::INT AS days, max(score) AS best_score
FROM (SELECT *, date - row_number() OVER (
          PARTITION BY model, advertiser_id, product_id ORDER BY date)::INT AS run
      FROM published_lists)
GROUP BY model, advertiser_id, product_id, run
