WITH counts AS (
    SELECT date, advertiser_id, product_id, count(*) AS total,
           count(*) FILTER (logged_at::DATE <= date) AS on_time
    FROM usable_rows WHERE log = 'product_views' GROUP BY ALL
),
lists AS (
    SELECT date, advertiser_id, sum(total)::BIGINT AS views,
           sum(total - on_time)::BIGINT AS late_views,
           list(product_id ORDER BY total DESC, product_id)[:20] AS complete,
           coalesce((list(product_id ORDER BY on_time DESC, product_id) FILTER (on_time > 0))[:20],
                    []) AS at_midnight
    FROM counts GROUP BY ALL
)
SELECT date, advertiser_id, views, late_views,
       len(complete) - len(list_intersect(complete, at_midnight)) AS entered,
       complete <> at_midnight AS reordered
FROM lists WHERE late_views > 0
