WITH uploaded AS (
    SELECT advertiser_id, count(DISTINCT file_name) AS files
    FROM upload_records
    WHERE is_latest AND dataset = 'advertiser_ids' AND status = 'ok' AND advertiser_id IS NOT NULL
    GROUP BY ALL
)
SELECT advertiser_id,
       CASE WHEN active.advertiser_id IS NULL THEN 'added'
            WHEN uploaded.advertiser_id IS NULL THEN 'removed' ELSE 'kept' END AS change,
       coalesce(files, 0) AS files
FROM uploaded FULL JOIN active USING (advertiser_id)
