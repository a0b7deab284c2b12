SELECT * EXCLUDE (body),
       if(ok > 0, nullif(min(file_name) OVER (PARTITION BY dataset, body), file_name), NULL)
           AS copy_of
FROM (SELECT dataset, file_name, uploads, body,
             count(*) FILTER (status = 'ok') AS ok,
             count(*) FILTER (status = 'missing_column') AS missing_column,
             count(*) FILTER (status = 'malformed') AS malformed,
             count(*) FILTER (status = 'bad_date') AS bad_date
      FROM (SELECT dataset, file_name, count(*) AS uploads,
                   last(body ORDER BY uploaded_at, upload_id) AS body
            FROM csv_uploads WHERE dataset IN ('advertiser_ids', 'product_views', 'ads_views')
            GROUP BY ALL)
      LEFT JOIN (FROM upload_records WHERE is_latest) USING (dataset, file_name)
      GROUP BY ALL)
