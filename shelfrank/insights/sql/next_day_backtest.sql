SELECT model, date,
       count(*) FILTER (log = 'product_views') AS views,
       count(listed) FILTER (log = 'product_views') AS covered_views,
       count(*) FILTER (type = 'click') AS clicks,
       count(listed) FILTER (type = 'click') AS covered_clicks,
       covered_views / nullif(views, 0) AS view_share,
       covered_clicks / nullif(clicks, 0) AS click_share
FROM (SELECT model, day::DATE AS date
      FROM models,
           generate_series(DATE '2024-05-02', DATE '2024-05-28', INTERVAL 1 DAY) AS days(day))
LEFT JOIN usable_rows USING (date)
LEFT JOIN (SELECT model, advertiser_id, product_id, date + 1 AS date, true AS listed FROM computed)
USING (model, date, advertiser_id, product_id)
GROUP BY model, date
