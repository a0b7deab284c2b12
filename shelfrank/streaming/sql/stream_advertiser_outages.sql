SELECT advertiser_id, logged_at AS silent_since,
       lead(logged_at) OVER (PARTITION BY advertiser_id ORDER BY logged_at) AS resumed_at
FROM active_rows WHERE log = 'product_views'
QUALIFY coalesce(resumed_at, (SELECT max(logged_at) FROM product_views))
        > logged_at + INTERVAL 24 HOUR
