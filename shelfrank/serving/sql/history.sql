SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY date DESC, score DESC NULLS FIRST, product_id NULLS LAST)::INT AS position,
       product_id, model, score
FROM accepted_calls JOIN published USING (model, advertiser_id)
WHERE endpoint = 'history' AND date >= today - 7
