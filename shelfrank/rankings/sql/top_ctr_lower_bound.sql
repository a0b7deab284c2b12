WITH products AS (
    SELECT advertiser_id, product_id, sum(impressions)::BIGINT AS n, sum(clicks)::BIGINT AS c
    FROM ad_counts GROUP BY ALL HAVING n > 0
),
bounded AS (
    SELECT *, least(c, n) / n AS p, 1.96::DOUBLE AS z,
           if(c = 0, 0, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
                        / (1 + z * z / n)) AS lower_bound
    FROM products
)
SELECT advertiser_id, product_id, n AS impressions, c AS clicks, lower_bound, row_number() OVER (
    PARTITION BY advertiser_id ORDER BY lower_bound DESC, product_id)::INT AS position
FROM bounded QUALIFY position <= 20
