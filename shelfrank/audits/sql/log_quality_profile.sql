SELECT log, logged_at::DATE AS logged_on, count(*) AS row_count,
       count(*) FILTER (date IS NULL) AS no_day,
       count(*) FILTER (logged_at::DATE > date) AS late,
       count(*) FILTER (advertiser_id IS NULL) AS null_advertiser,
       count(*) FILTER (product_id IS NULL) AS null_product,
       count(advertiser_id) - count(active.advertiser_id) AS inactive,
       count(*) FILTER (log = 'ads_views' AND coalesce(type, '') NOT IN ('click', 'impression'))
           AS other_type,
       count(*) - count(DISTINCT (advertiser_id, product_id, type, date_text, logged_at)) AS repeats
FROM log_rows LEFT JOIN active USING (advertiser_id)
GROUP BY ALL
