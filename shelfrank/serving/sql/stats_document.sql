WITH recent AS (
    SELECT model = 'top_ctr_df' AS is_ctr, advertiser_id, count(product_id) AS n
    FROM published WHERE date >= DATE '2024-04-25'
    GROUP BY model, advertiser_id
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY n DESC, advertiser_id) <= 20
),
overall AS (
    SELECT advertiser_id, count(DISTINCT (date, product_id)) AS n FROM published GROUP BY ALL
)
SELECT
    (SELECT coalesce(list({'advertiser_id': advertiser_id} ORDER BY advertiser_id), [])
     FROM overall) AS advertisers,
    (SELECT coalesce(list({'advertiser_id_top_product': if(is_ctr, NULL, advertiser_id),
                           'scoring_iguales_top_product': if(is_ctr, NULL, n),
                           'advertiser_id_top_ctr': if(is_ctr, advertiser_id, NULL),
                           'scoring_iguales_top_ctr': if(is_ctr, n, NULL)}
                          ORDER BY is_ctr, n DESC, advertiser_id), [])
     FROM recent) AS variation,
    (SELECT coalesce(list({'advertiser_id_mas_estables': advertiser_id, 'score': n}
                          ORDER BY n DESC, advertiser_id)[:20], [])
     FROM overall) AS stability
