SELECT advertiser_id, product_id, logged_at AS first_at, log AS first_log
FROM active_rows ANTI JOIN published USING (advertiser_id, product_id)
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY advertiser_id, product_id ORDER BY logged_at, log) = 1
