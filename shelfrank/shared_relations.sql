-- Relations over the input tables that the DuckDB statements of the named queries share.
WITH active AS (
    SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL
),
log_rows AS (
    SELECT * EXCLUDE (date), date AS date_text,
           CASE WHEN date NOT LIKE '0000%' THEN TRY_CAST(
               regexp_extract(date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)', 1) AS DATE)
           END AS date
    FROM (SELECT 'ads_views' AS log, * FROM ads_views
          UNION ALL BY NAME
          SELECT 'product_views' AS log, * FROM product_views)
),
active_rows AS (
    SELECT * FROM log_rows SEMI JOIN active USING (advertiser_id)
),
usable_rows AS (
    SELECT * FROM active_rows WHERE date IS NOT NULL AND product_id IS NOT NULL
),
view_counts AS (
    SELECT advertiser_id, product_id, date, count(*) AS views
    FROM usable_rows WHERE log = 'product_views' GROUP BY ALL
),
ad_counts AS (
    SELECT advertiser_id, product_id, date,
           count(*) FILTER (type = 'impression') AS impressions,
           count(*) FILTER (type = 'click') AS clicks,
           min(seq) AS first_seen
    FROM usable_rows WHERE log = 'ads_views' GROUP BY ALL
),
view_lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY date, advertiser_id ORDER BY views DESC, product_id)::INT AS position
    FROM view_counts QUALIFY position <= 20
),
ctr_lists AS (
    SELECT *, clicks / greatest(impressions, 1) AS ctr, row_number() OVER (
        PARTITION BY date, advertiser_id ORDER BY ctr DESC, first_seen)::INT AS position
    FROM ad_counts QUALIFY position <= 20
),
zero_rule_lists AS (
    SELECT *, if(impressions = 0, 0, clicks / impressions) AS ctr, row_number() OVER (
        PARTITION BY date, advertiser_id ORDER BY ctr DESC, product_id)::INT AS position
    FROM ad_counts WHERE clicks + impressions > 0 QUALIFY position <= 20
),
computed AS (
    SELECT 'top_product_df' AS model, advertiser_id, product_id, date, views::DOUBLE AS score
    FROM view_lists
    UNION ALL
    SELECT 'top_ctr_df', advertiser_id, product_id, date, ctr FROM ctr_lists
),
published AS (
    SELECT 'top_product_df' AS model, advertiser_id, product_id, date, "count"::DOUBLE AS score
    FROM top_product_df
    UNION ALL
    SELECT 'top_ctr_df', advertiser_id, product_id, date, ctr FROM top_ctr_df
),
published_lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY model, advertiser_id, date
        ORDER BY score DESC NULLS LAST, product_id)::INT AS position
    FROM (SELECT model, advertiser_id, product_id, date, max(score) AS score, count(*) AS copies
          FROM published WHERE product_id IS NOT NULL GROUP BY ALL)
),
models AS (
    SELECT unnest(['top_product_df', 'top_ctr_df']) AS model
),
accepted_calls AS (
    SELECT DISTINCT request_id, endpoint, model, advertiser_id, requested_at::DATE AS today
    FROM api_requests SEMI JOIN active USING (advertiser_id) SEMI JOIN models USING (model)
),
upload_fields AS (
    SELECT *,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)]
           END AS fields
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM (SELECT * EXCLUDE (body),
                       regexp_split_to_array(
                           regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines,
                       row_number() OVER (
                           PARTITION BY dataset, file_name
                           ORDER BY uploaded_at DESC, upload_id DESC) = 1 AS is_latest
                FROM csv_uploads))
),
upload_records AS (
    SELECT upload_id, dataset, file_name, uploaded_at, is_latest, line_no::BIGINT AS line_no,
           names, fields,
           fields[list_position(names, 'advertiser_id')] AS advertiser_id,
           fields[list_position(names, 'product_id')] AS product_id,
           if(dataset = 'ads_views', fields[list_position(names, 'type')], NULL) AS type,
           if(dataset = 'advertiser_ids', NULL, fields[list_position(names, 'date')]) AS written,
           CASE WHEN written NOT LIKE '0000%' THEN TRY_CAST(
               regexp_extract(written, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)', 1) AS DATE)
           END AS date,
           CASE WHEN NOT list_has_all(coalesce(names, []), CASE dataset
                    WHEN 'advertiser_ids' THEN ['advertiser_id']
                    WHEN 'product_views' THEN ['advertiser_id', 'product_id', 'date']
                    ELSE ['advertiser_id', 'product_id', 'date', 'type'] END) THEN 'missing_column'
                WHEN fields IS NULL OR len(fields) <> len(names) THEN 'malformed'
                WHEN written IS NOT NULL AND date IS NULL THEN 'bad_date'
                ELSE 'ok' END AS status
    FROM upload_fields
    JOIN (SELECT upload_id, fields AS names FROM upload_fields WHERE line_no = 1) USING (upload_id)
    WHERE line_no > 1 AND line <> ''
)
