SELECT DISTINCT date, 'product_views_' || date::VARCHAR AS name
FROM log_rows WHERE log = 'product_views' AND date IS NOT NULL
