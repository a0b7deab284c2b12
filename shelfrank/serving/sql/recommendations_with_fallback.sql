WITH lists AS (
    SELECT model, advertiser_id, date, list(product_id ORDER BY position) AS products
    FROM published_lists WHERE position <= 20 GROUP BY ALL
)
SELECT request_id, date AS served_date, (today - 1 - date)::INT AS stale_days,
       coalesce(products, []) AS products
FROM accepted_calls AS calls
LEFT JOIN lists ON calls.model = lists.model AND calls.advertiser_id = lists.advertiser_id
               AND date < today
WHERE endpoint = 'recommendations'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY date DESC) = 1
