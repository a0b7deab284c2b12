SELECT advertiser_id, count(DISTINCT model) AS models FROM published GROUP BY ALL
