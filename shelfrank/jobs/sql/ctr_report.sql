SELECT advertiser_id, product_id, date,
       printf('%.4f', coalesce(count(*) FILTER (type = 'click')
                               / nullif(count(*) FILTER (type = 'impression'), 0), 0)
       )::DOUBLE AS ctr
FROM log_rows WHERE log = 'ads_views' GROUP BY ALL
