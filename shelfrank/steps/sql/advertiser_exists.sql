SELECT DISTINCT request_id, advertiser_id, active.advertiser_id IS NOT NULL AS active
FROM api_requests LEFT JOIN active USING (advertiser_id)
WHERE endpoint IN ('recommendations', 'history')
