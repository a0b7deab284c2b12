SELECT log, date, log || '_' || date::VARCHAR AS name, count(*) AS row_count,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM log_rows GROUP BY ALL
