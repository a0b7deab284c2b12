WITH due AS (
    SELECT day::DATE AS date,
           if(day IN (SELECT date FROM top_product_df INTERSECT SELECT date FROM top_ctr_df),
              'kept', 'published') AS action
    FROM generate_series(DATE '2024-05-01', DATE '2024-05-28', INTERVAL 1 DAY) AS days(day)
),
choices AS (
    SELECT *, 'kept' AS action FROM published UNION ALL SELECT *, 'published' FROM computed
)
SELECT model, date, action, count(advertiser_id) AS row_count,
       count(DISTINCT advertiser_id) AS advertisers, coalesce(sum(score), 0) AS score_sum
FROM (SELECT * FROM models, due) LEFT JOIN choices USING (model, date, action)
GROUP BY ALL
