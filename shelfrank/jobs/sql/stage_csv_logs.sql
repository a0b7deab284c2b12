WITH sound AS (
    SELECT * FROM upload_records WHERE is_latest AND status = 'ok'
)
SELECT dataset, file_name, line_no, advertiser_id, product_id, type, date,
       list_sort([{'name': name, 'value': fields[list_position(names, name)]}
                  FOR name IN list_distinct(names)
                  IF name NOT IN ('advertiser_id', 'product_id', 'date')
                     AND (name <> 'type' OR dataset = 'product_views')
                     AND fields[list_position(names, name)] IS NOT NULL]) AS extras
FROM sound
WHERE dataset IN ('ads_views', 'product_views') AND date = DATE '2024-05-29'
  AND advertiser_id IN (SELECT advertiser_id FROM sound WHERE dataset = 'advertiser_ids')
