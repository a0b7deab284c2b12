SELECT request_id, if(reason IS NULL, 200, 400) AS status, reason
FROM (SELECT DISTINCT request_id,
             CASE WHEN models.model IS NULL THEN 'invalid_model'
                  WHEN active.advertiser_id IS NULL THEN 'invalid_advertiser' END AS reason
      FROM api_requests LEFT JOIN models USING (model) LEFT JOIN active USING (advertiser_id)
      WHERE endpoint IN ('recommendations', 'history'))
