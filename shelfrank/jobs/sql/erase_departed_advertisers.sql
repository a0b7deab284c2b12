WITH new_list AS (
    SELECT advertiser_id FROM upload_records
    WHERE is_latest AND status = 'ok' AND dataset = 'advertiser_ids' AND advertiser_id IS NOT NULL
),
departed AS (
    SELECT advertiser_id, true AS has_left FROM active ANTI JOIN new_list USING (advertiser_id)
    WHERE EXISTS (FROM new_list)
),
stored_rows AS (
    SELECT log AS table_name, date, advertiser_id FROM log_rows
    UNION ALL
    SELECT model, date, advertiser_id FROM published
)
SELECT table_name, date, count(has_left) AS deleted, count(*) - count(has_left) AS kept,
       count(DISTINCT advertiser_id) FILTER (has_left IS NULL) AS advertisers
FROM stored_rows LEFT JOIN departed USING (advertiser_id) GROUP BY ALL
