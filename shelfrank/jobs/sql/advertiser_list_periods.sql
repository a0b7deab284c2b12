WITH terms AS (
    SELECT upload_id, uploaded_at AS starts,
           lead(uploaded_at) OVER (PARTITION BY file_name ORDER BY uploaded_at, upload_id) AS ends
    FROM csv_uploads WHERE dataset = 'advertiser_ids'
),
steps AS (
    SELECT advertiser_id, unnest([starts, ends]) AS instant, unnest([1, -1]) AS step
    FROM upload_records JOIN terms USING (upload_id)
    WHERE status = 'ok' AND advertiser_id IS NOT NULL
),
levels AS (
    SELECT advertiser_id, instant, sum(step) AS net,
           sum(sum(step)) OVER (PARTITION BY advertiser_id ORDER BY instant) AS mentions
    FROM steps WHERE instant IS NOT NULL GROUP BY advertiser_id, instant
)
SELECT advertiser_id, instant AS valid_from,
       lead(instant) OVER (PARTITION BY advertiser_id ORDER BY instant) AS valid_to
FROM levels WHERE (mentions > 0) <> (mentions - net > 0)
QUALIFY mentions > 0
