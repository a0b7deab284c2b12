SELECT advertiser_id, product_id, date,
       coalesce(count(*) FILTER (type = 'click')
                / nullif(count(*) FILTER (type = 'impression'), 0), 0) AS ctr
FROM log_rows WHERE log = 'ads_views' GROUP BY ALL
