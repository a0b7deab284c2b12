SELECT dataset, file_name, line_no, status,
       if(status = 'ok', advertiser_id, NULL) AS advertiser_id,
       if(status = 'ok', product_id, NULL) AS product_id,
       if(status = 'ok', type, NULL) AS type,
       if(status = 'ok', date, NULL) AS date
FROM upload_records WHERE is_latest AND dataset IN ('ads_views', 'product_views')
