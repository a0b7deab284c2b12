SELECT * FROM published
SEMI JOIN (SELECT model, advertiser_id, requested_at::DATE - 1 AS date
           FROM api_requests WHERE endpoint = 'recommendations') USING (model, advertiser_id, date)
