SELECT DISTINCT request_id, requested_at::DATE - 1 AS yesterday, requested_at::DATE - 7 AS since
FROM api_requests WHERE endpoint IN ('recommendations', 'history')
