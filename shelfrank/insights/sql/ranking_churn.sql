WITH lists AS (
    SELECT model, advertiser_id, date, list(product_id) AS products
    FROM published_lists GROUP BY ALL
)
SELECT model, advertiser_id, date, len(list_intersect(products, previous)) AS kept,
       len(products) - kept AS entered, len(previous) - kept AS dropped,
       (entered + dropped) / (kept + entered + dropped) AS churn
FROM lists
JOIN (SELECT model, advertiser_id, date + 1 AS date, products AS previous FROM lists)
USING (model, advertiser_id, date)
