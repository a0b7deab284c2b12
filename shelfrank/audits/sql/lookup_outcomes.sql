SELECT called_on, endpoint, count(*) AS calls,
       count(*) FILTER (outcome = 'model') AS invalid_model,
       count(*) FILTER (outcome = 'advertiser') AS invalid_advertiser,
       count(*) FILTER (outcome = 'empty') AS empty,
       count(*) FILTER (outcome = 'answered') AS answered
FROM (SELECT called_on, endpoint,
             CASE WHEN (model IN (FROM models)) IS NOT TRUE THEN 'model'
                  WHEN (advertiser_id IN (FROM active)) IS NOT TRUE THEN 'advertiser'
                  WHEN EXISTS (
                      FROM published
                      WHERE model = call.model AND advertiser_id = call.advertiser_id
                        AND if(endpoint = 'history', date >= called_on - 7, date = called_on - 1))
                  THEN 'answered' ELSE 'empty' END AS outcome
      FROM (SELECT DISTINCT *, requested_at::DATE AS called_on FROM api_requests) AS call
      WHERE endpoint IN ('recommendations', 'history'))
GROUP BY ALL
