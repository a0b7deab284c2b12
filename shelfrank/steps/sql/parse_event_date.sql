SELECT seq, date_text AS date, log_rows.date AS day FROM log_rows WHERE log = 'ads_views'
